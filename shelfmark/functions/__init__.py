"""Column expressions for text, dates, JSON and CSV, plus vector arithmetic."""
