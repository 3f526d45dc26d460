"""Column expressions: text normalization, ZIP parsing, number coercion, SQL text."""
