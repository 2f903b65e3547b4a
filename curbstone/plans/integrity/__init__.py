"""Integrity checks for the master tables, whose underlying files do not enforce constraints."""
