"""Readers for the exports and sinks for the results."""
