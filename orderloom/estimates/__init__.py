"""Cheaper approximations of exact results, each with a documented error."""
