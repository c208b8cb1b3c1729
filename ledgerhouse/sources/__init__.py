"""Data sources: stored procedures, delimited files, table folders and the catalog."""
