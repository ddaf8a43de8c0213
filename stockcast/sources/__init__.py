"""Data sources and sinks: files, catalog tables, SQL warehouses and CSV uploads."""
