"""Readers and writers for stored tables, workbook files, CSV and incrementally updated tables."""
