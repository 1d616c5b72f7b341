"""Operators: DataFrame-to-DataFrame steps of the review analyses."""
