"""Readers for landed files and atomic table writers."""
