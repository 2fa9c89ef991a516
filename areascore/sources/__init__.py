"""Readers and writers for the tables, layers and documents that jobs exchange."""
