"""Data quality checks for issues in delivered files and stored records that distort analyses."""
