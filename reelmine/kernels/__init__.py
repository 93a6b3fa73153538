"""Single-task kernels that process a chunk of data whose size is bounded by the caller."""
