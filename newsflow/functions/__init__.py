"""Column expressions: text enrichment and zone-free time helpers."""
