"""Column expressions: line amounts, calendar parts and display formats."""
