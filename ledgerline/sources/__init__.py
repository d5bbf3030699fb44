"""Declared table schemas and snapshot loading."""
