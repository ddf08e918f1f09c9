"""Column expressions: cleaning rules, features, measures, geometry and display formats."""
