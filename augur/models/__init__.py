"""Learners: MLlib estimators wired to the tables, and fits MLlib lacks."""
