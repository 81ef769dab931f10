"""Market and data lake analytics, implemented as DataFrame transformations.

The refined table has one row per coin and day, so a coin's history is bounded by the number of days
and fits in one window partition. Coins per day and raw quotes per coin are unbounded, so they are
processed with the operators in `ratelake.operators`.
"""
