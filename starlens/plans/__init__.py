"""Multi-stage runs that write every stage and resume at the first incomplete one."""
