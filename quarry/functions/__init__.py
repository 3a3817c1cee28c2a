"""Column expressions: pattern tests, number and date parsing, text cleaning."""
