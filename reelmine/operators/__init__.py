"""Operators: DataFrame transformations that neither read inputs nor write results."""
