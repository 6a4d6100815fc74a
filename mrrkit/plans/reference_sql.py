"""Reference SQL (DuckDB) for the pipeline jobs' summaries, over the raw export tables."""

from __future__ import annotations

from mrrkit.operators import reference_sql as ops

LANDED_ROW_COUNTS = """
SELECT 'order_export' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(*) AS BIGINT) AS rows_written FROM order_export
UNION ALL SELECT 'customer_export', COUNT(*), COUNT(*) FROM customer_export
UNION ALL SELECT 'product_export', COUNT(*), COUNT(*) FROM product_export
UNION ALL SELECT 'subscription_export', COUNT(*), COUNT(*) FROM subscription_export"""

STAGING_ROW_COUNTS = f"""
SELECT 'stg_orders' AS relation, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({ops.DISTINCT_ORDER_LINES})
UNION ALL SELECT 'stg_customers', COUNT(*) FROM customer_export
UNION ALL SELECT 'stg_products', COUNT(*) FROM product_export WHERE product_code IS NOT NULL
UNION ALL SELECT 'stg_subscriptions', COUNT(*) FROM subscription_export"""
