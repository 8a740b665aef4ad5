"""DataFrame-to-DataFrame operators: marks in force, lookups, aggregates,
ranking, nesting, sketches and models."""
