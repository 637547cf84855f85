"""DataFrame transformations.

Throughout, ``prices`` means clean prices: one positive ``price`` per ``asset_symbol`` and ``date``.
After deduplication an asset has at most one row per calendar day, so per-asset window partitions
and collected lists stay small. Raw rows, ticks and plans have no such bound; they are aggregated,
salted or chunked before any step that processes a whole group in a single task.
"""
