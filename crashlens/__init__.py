"""Analytics on police records of motor-vehicle crashes, built on PySpark."""

__version__ = "0.1.0"
