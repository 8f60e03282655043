"""Spatial grid index that turns a radius search into an equi-join.

A point is a struct with integer ``east`` and ``north`` fields. Key one side of the join by
:func:`containing_cell` and the other by :func:`explode_cells_in_radius`, so that every pair within
the radius matches exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell size as a multiple of the radius. A search covers 2.8 cells on average and four at most.
CELL_RADII = 3


def grid_cell(east: Column, north: Column, size: int) -> Column:
    return F.struct(
        F.floor(east / size).alias("column"), F.floor(north / size).alias("row")
    )


def containing_cell(point: Column, radius: int) -> Column:
    return grid_cell(point["east"], point["north"], CELL_RADII * radius)


def explode_cells_in_radius(point: Column, radius: int) -> Column:
    """Generate one row for each cell that may contain a point within ``radius``."""
    corners = [
        grid_cell(point["east"] + dx, point["north"] + dy, CELL_RADII * radius)
        for dx in (-radius, radius)
        for dy in (-radius, radius)
    ]
    return F.explode(F.array_distinct(F.array(*corners)))


def squared_distance(a: Column, b: Column) -> Column:
    dx = a["east"] - b["east"]
    dy = a["north"] - b["north"]
    return dx * dx + dy * dy
