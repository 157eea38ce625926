"""Column expressions for splitting text into lines, phrases and words and measuring their length."""
