"""Column-level building blocks: time arithmetic, text keys, labels and measures."""
