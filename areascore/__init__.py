"""Impute missing property condition labels and publish housing-condition scores per area."""

__version__ = "0.1.0"
