"""Checks for database constraints that the data lake does not enforce: primary and foreign keys, lengths and schema."""
