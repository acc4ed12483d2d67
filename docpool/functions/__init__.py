"""Column expressions: text cleaning, term hashing, in-row counting and vector arithmetic."""
