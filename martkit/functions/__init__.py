"""Scalar and aggregate expressions, all composed of Spark's built-in functions."""
