"""DuckDB reference queries for `latecast.plans.ingest`."""

from latecast.plans.inputs_sql import (
    CSV_FIELDS,
    CSV_RECORDS,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    PARSED_EVENTS,
)
from latecast.schemas import ORDER_ITEMS

ACCEPTED_RECORDS = (
    f"SELECT {', '.join(ORDER_ITEMS.names)} FROM ({CSV_RECORDS}) WHERE reason IS NULL"
)

REJECTED_LINES = f"SELECT line_id, file_name, reason, column_name FROM ({CSV_RECORDS}) WHERE reason IS NOT NULL"

INFERRED_TYPES = f"""
WITH vals AS (
    SELECT *, regexp_full_match(v, {INTEGER_PATTERN}) AS whole, regexp_full_match(v, {DECIMAL_PATTERN}) AS number
    FROM (SELECT unnest(fields) AS v, generate_subscripts(fields, 1) AS column_no
          FROM ({CSV_FIELDS}) WHERE len(fields) = 53)
    WHERE v IS NOT NULL
)
SELECT column_no::INT AS column_no, {ORDER_ITEMS.names}[column_no] AS column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(v AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS filled_count, count(*) FILTER (NOT number) AS non_numeric_count
FROM range(1, 54) positions(column_no) LEFT JOIN vals USING (column_no) GROUP BY column_no
"""

MERGED_HISTORY = f"""
WITH newest AS (
    SELECT * FROM ({CSV_RECORDS}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY delivered_at DESC, line_id DESC) = 1
)
SELECT order_item_id, order_status, delivery_status, days_real, late_delivery_risk, sales,
       CASE WHEN order_item_id IN (SELECT order_item_id FROM order_items) THEN 'updated' ELSE 'inserted' END
           AS change_kind,
       file_name
FROM newest
UNION ALL
SELECT DISTINCT order_item_id, order_status, delivery_status, days_real, late_delivery_risk, sales, 'kept', NULL
FROM order_items ANTI JOIN newest USING (order_item_id)
"""

EVENT_FIELDS = (
    f"SELECT * EXCLUDE (received_at, line_text, reason) FROM ({PARSED_EVENTS})"
)
