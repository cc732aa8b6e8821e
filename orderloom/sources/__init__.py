"""Readers for raw exports and writers for staged, published and incrementally merged tables."""
