"""Column expressions shared by all domains."""
