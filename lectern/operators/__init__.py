"""DataFrame operators shared across jobs. None of them processes an unbounded group in a single task."""
