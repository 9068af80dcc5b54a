"""Domain-agnostic, skew-safe DataFrame operators. None processes an entire group in a single task."""
