"""Scalar column expressions evaluated natively by Spark."""
