"""Scalar Column expressions for text, terms, dates, URLs, salaries and HTML."""
