"""Spatial and temporal crash analyses: trends, hot spots and secondary crashes."""
