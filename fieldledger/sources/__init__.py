"""Readers for landed files and stored tables, file catalogs and sinks."""
