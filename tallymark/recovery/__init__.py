"""Recovery of records the cascade leaves unmatched: additional matching strategies, suggestions and case grouping."""
