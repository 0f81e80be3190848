"""Export readers, library flattening and the append-only store with its load history."""
