"""Curve builders and the jobs that run them over the quote tables."""
