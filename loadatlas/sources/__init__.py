"""Readers for the delivered input tables and the load-curve folder layout."""
