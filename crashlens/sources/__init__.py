"""I/O for the crash tables, CSV files, the delivery log and working directories."""
