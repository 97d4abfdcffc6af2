"""Column expressions: lenient casts, the header rule, dates, stamps, field splitting, addresses."""
