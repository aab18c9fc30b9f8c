"""DataFrame operators: shredding, lookups, rules, aggregates, state and sync."""
