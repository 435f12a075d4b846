"""DataFrame-to-DataFrame operators: sparse matrices, graph labels and components, skew-safe joins."""
