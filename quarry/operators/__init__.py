"""Reusable DataFrame operators: period filters, first/latest row per key,
pivots and shares, as-of lookups, nearest-neighbour search, principal
components, k-means and sketches."""
