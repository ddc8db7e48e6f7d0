"""Data lineage: track the datasets each model reads and writes, and derive their dependencies."""
