"""I/O for input tables, stored tables, landing folders, CSV files and the catalog."""
