"""Scalar column expressions: time parsing, local clock fields, period labels, ratios."""
