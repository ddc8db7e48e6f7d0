"""Table storage layout: detect small files and poor partition keys, and rewrite the affected tables."""
