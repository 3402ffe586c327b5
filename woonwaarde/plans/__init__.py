"""Whole jobs composed from the operators, each reading the platform's tables from a folder."""
