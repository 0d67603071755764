"""Sales, stock and purchasing analyses."""
