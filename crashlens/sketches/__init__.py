"""Approximate aggregations that use bounded-size sketches to avoid shuffling every value."""
