"""Table operators: validation, keyed writes, change replay, lookups, listings and audits."""
