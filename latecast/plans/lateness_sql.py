"""DuckDB reference queries for `latecast.plans.lateness`."""

from latecast.plans.inputs_sql import (
    LABELLED,
    GEOCODED_ORDERS,
    LOCATION_KEY,
    ORDER_TIME,
)

LATE_RATE_BY_MODE = f"""
SELECT shipping_mode, count(*) AS row_count, count(*) FILTER ({LABELLED}) AS labelled_rows,
       avg(late_delivery_risk) FILTER ({LABELLED}) AS late_rate,
       count(distance) AS distance_rows, avg(distance) AS avg_distance
FROM ({GEOCODED_ORDERS}) GROUP BY shipping_mode
"""

LATE_RATE_BY_DISTANCE = f"""
SELECT shipping_mode, (floor(distance / 1000) * 1000)::INT AS band_km, count(*) AS row_count,
       avg(late_delivery_risk) AS late_rate, avg(days_real::BIGINT - days_scheduled) AS avg_delay_days
FROM ({GEOCODED_ORDERS}) WHERE {LABELLED} GROUP BY ALL
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT market, date_trunc('month', {ORDER_TIME})::DATE AS order_month, count(*) AS row_count,
           count(DISTINCT order_id) AS order_count, avg(late_delivery_risk) AS late_rate
    FROM order_items WHERE {LABELLED} GROUP BY ALL
)
SELECT m.*, p.late_rate AS previous_late_rate
FROM months m LEFT JOIN months p
  ON p.market IS NOT DISTINCT FROM m.market AND p.order_month + INTERVAL 1 MONTH = m.order_month
"""

RISKIEST_DESTINATIONS = f"""
SELECT market,
       (row_number() OVER (PARTITION BY market ORDER BY late_rate DESC, row_count DESC, location_str))::INT
           AS rank_no,
       location_str, row_count, late_count, late_rate
FROM (SELECT market, {LOCATION_KEY} AS location_str, count(*) AS row_count,
             sum(late_delivery_risk)::BIGINT AS late_count, late_count / row_count AS late_rate
      FROM order_items WHERE {LABELLED} AND market IS NOT NULL AND location_str IS NOT NULL
      GROUP BY market, location_str HAVING count(*) >= 20)
QUALIFY rank_no <= 10
"""

LABEL_AUDIT = """
SELECT delivery_status,
       CASE sign(days_real::BIGINT - days_scheduled) WHEN 1 THEN 'over' WHEN 0 THEN 'equal'
            WHEN -1 THEN 'under' ELSE 'unknown' END AS days_outcome,
       count(*) FILTER (late_delivery_risk = 1) AS late_count,
       count(*) FILTER (late_delivery_risk = 0) AS on_time_count,
       count(*) - late_count - on_time_count AS unlabelled_count,
       count(*) FILTER (late_delivery_risk = (delivery_status != 'Late delivery')::INT) AS contradicting_count
FROM order_items GROUP BY delivery_status, days_outcome
"""
