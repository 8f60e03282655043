"""Models for injuries, charges, vehicles and locations.

Identical examples are aggregated into counts before training, so models iterate over distinct
examples and only the aggregation scales with table size.
"""
