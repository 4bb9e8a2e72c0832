"""Plan helpers for large or skewed data: size-aware broadcasts, sliced windows, checkpointing."""
