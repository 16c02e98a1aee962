"""Incrementally maintained tables. Batch and streaming jobs share the same update logic."""
