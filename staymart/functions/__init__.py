"""Column expressions for parsing raw export text, rounding and probability distributions."""
