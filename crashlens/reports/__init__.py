"""Summary tables and comparisons by crash, vehicle, person and charge."""
