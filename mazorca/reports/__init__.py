"""Reports on exports, prices and production.

Facts are aggregated before any window function is applied, so a window partition holds at most one
row per destination, province, month or week, regardless of fact volume. Product cardinality grows
with the data, so product rankings use a distributed sort instead.
"""
