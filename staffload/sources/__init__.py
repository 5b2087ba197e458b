"""Typed scans of the report inputs, workbook ingestion and dataset sinks."""
