"""Micro-batch maintenance of the current tables from streamed source rows."""
