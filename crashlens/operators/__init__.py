"""Domain-independent DataFrame operators: all column names are parameters."""
