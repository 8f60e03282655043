"""Column expressions for crash record predicates, aggregates and text parsing."""
