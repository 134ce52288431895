"""Ingestion of delivered workbooks and cells from manually maintained spreadsheets."""
