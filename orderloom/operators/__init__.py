"""DataFrame transformations that build the five reporting tables."""
