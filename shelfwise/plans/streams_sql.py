"""Reference SQL (DuckDB dialect) for the streaming jobs: each equals its batch twin."""

from shelfwise.plans.targets_sql import CURRENT_TARGETS_SQL

STREAM_REGISTER_STATE_SQL = CURRENT_TARGETS_SQL

STREAM_HUB_MOVEMENTS_SQL = """
SELECT m.day, m.store_id, c.category,
       coalesce(sum(m.general), 0.0) AS general, coalesce(sum(m.reserve), 0.0) AS reserve,
       coalesce(sum(m.exposition), 0.0) AS exposition
FROM stock_moves m JOIN shops s ON s.store_id = m.store_id JOIN catalog c ON c.product_id = m.product_id
GROUP BY ALL
"""
