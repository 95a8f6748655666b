"""Declared-schema readers and writers: tables, stage tables, reports, manifests, databases."""
