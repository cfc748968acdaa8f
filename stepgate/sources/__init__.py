"""Readers and parsers: stored frames, the runs sheet, and text logs."""
