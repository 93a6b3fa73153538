"""Query plan helpers for the operators: materialization and skew-resistant joins and rankings."""
