"""DataFrame-to-DataFrame jobs: each takes input frames and returns a lazy result frame."""
