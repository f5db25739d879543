"""Column helpers for text, numbers and dates."""
