"""Structured Streaming jobs over landed workbook files."""
