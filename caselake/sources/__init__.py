"""Readers for directories, CSV and JSON files, databases, worksheets and exported tables."""
