"""Streaming jobs that keep stored tables up to date as reviews and listing updates arrive."""
