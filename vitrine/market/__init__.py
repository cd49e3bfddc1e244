"""Competitor data: price listings, marketplace orders, and comparisons with the shop."""
