"""Scalar helper functions that use only built-in Spark expressions."""
