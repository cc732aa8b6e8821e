"""Exact joins, ranks, medians and groupings that tolerate heavy data skew."""
