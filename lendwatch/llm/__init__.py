"""Operators for preparing large text and vector corpora as training data."""
