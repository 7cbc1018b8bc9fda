"""Storage I/O: feeds, landed files, lake tables, the catalog and exports."""
