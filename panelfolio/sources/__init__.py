"""I/O for input tables, vendor text files, persisted tables and scratch storage."""
