"""Short queries for common use cases, which also serve as usage examples for the library."""
