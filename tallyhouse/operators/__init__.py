"""Skew-resistant DataFrame operators missing from Spark. None requires all rows of a key to fit in one task."""
