"""Incremental jobs over raw inputs that arrive as streams of appended files."""
