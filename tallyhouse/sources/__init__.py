"""I/O for input tables, landing files, stored tables and the shared scratch folder."""
