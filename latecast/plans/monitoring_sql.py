"""DuckDB reference queries for `latecast.plans.monitoring`."""

from latecast.plans.inputs_sql import SCORED_EVENTS

_RANKED_STATS = """
SELECT (row_number() OVER (ORDER BY batch_time DESC, shipping_mode NULLS LAST, doc_id))::INT AS row_no,
       shipping_mode, avg_risk, avg_distance, order_count, batch_time
FROM stats_log
"""

RECENT_STATS = (
    f"SELECT *, row_no <= 10 AS in_table FROM ({_RANKED_STATS}) WHERE row_no <= 100"
)

_KPI_AGGREGATES = """
count(*) AS documents, coalesce(sum(order_count), 0)::BIGINT AS total_orders, avg(avg_risk) AS avg_risk,
sum(avg_risk * order_count) / nullif(sum(order_count), 0) AS weighted_risk
"""

HEADLINE_KPIS = f"""
SELECT {_KPI_AGGREGATES}, max(batch_time) AS last_batch_time, strftime(max(batch_time), '%H:%M:%S') AS last_update
FROM ({RECENT_STATS})
"""

RISK_BY_MODE = f"""
SELECT shipping_mode, count(*) AS documents, sum(order_count)::BIGINT AS order_count, sum(avg_risk) AS risk_sum,
       avg(avg_risk) AS risk_mean, sum(avg_risk * order_count) / nullif(sum(order_count), 0) AS risk_weighted
FROM ({RECENT_STATS}) GROUP BY shipping_mode
"""

LATEST_BY_MODE = """
SELECT shipping_mode, batch_time, avg_risk, avg_distance, order_count,
       (epoch_us(max(batch_time) OVER ()) - epoch_us(batch_time)) / 1e6 AS lag_seconds
FROM stats_log QUALIFY row_number() OVER (PARTITION BY shipping_mode ORDER BY batch_time DESC, doc_id) = 1
"""

KPI_HISTORY = f"""
WITH numbered AS ({_RANKED_STATS})
SELECT starts.batch_time, {_KPI_AGGREGATES}
FROM (SELECT batch_time, min(row_no) AS first_no FROM numbered GROUP BY batch_time) starts
JOIN numbered ON row_no BETWEEN first_no AND first_no + 99
GROUP BY starts.batch_time
"""

SINK_HEALTH = """
SELECT *, row_count > 0 AS healthy, CASE WHEN min(row_count) OVER () > 0 THEN 'ok' ELSE 'failed' END AS overall
FROM (SELECT 'prediction_log' AS sink, count(*) AS row_count, max(event_time) AS latest_time FROM prediction_log
      UNION ALL SELECT 'stats_log', count(*), max(batch_time) FROM stats_log)
"""

RECONCILIATION = """
SELECT coalesce(p.log_day, s.log_day) AS log_day, coalesce(p.shipping_mode, s.shipping_mode) AS shipping_mode,
       coalesce(p.orders, 0) AS logged_orders, coalesce(s.orders, 0)::BIGINT AS stats_orders,
       logged_orders - stats_orders AS difference,
       ['more_statistics', 'match', 'more_predictions'][sign(difference) + 2] AS status
FROM (SELECT event_time::DATE AS log_day, shipping_mode, count(*) AS orders FROM prediction_log GROUP BY ALL) p
FULL JOIN (SELECT batch_time::DATE AS log_day, shipping_mode, sum(order_count) AS orders
           FROM stats_log GROUP BY ALL) s
  ON p.log_day IS NOT DISTINCT FROM s.log_day AND p.shipping_mode IS NOT DISTINCT FROM s.shipping_mode
"""

OUTAGES = """
SELECT gap_start, gap_end, gap_seconds, count(event_time) AS logged_orders
FROM (SELECT lag(batch_time) OVER (ORDER BY batch_time) AS gap_start, batch_time AS gap_end,
             (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
      FROM (SELECT DISTINCT batch_time FROM stats_log) QUALIFY gap_seconds > 15)
LEFT JOIN prediction_log ON event_time > gap_start AND event_time < gap_end
GROUP BY ALL
"""

DAILY_PREDICTIONS = """
SELECT event_time::DATE AS event_day, shipping_mode, count(*) AS row_count,
       count(*) - count(DISTINCT (event_time, quantity, distance_km, late_risk_prediction)) AS repeated_rows,
       count(*) FILTER (late_risk_prediction = 1) AS flagged_count,
       avg(distance_km) FILTER (isfinite(distance_km)) AS avg_distance
FROM prediction_log GROUP BY event_day, shipping_mode
"""

HOURLY_STATS = """
SELECT date_trunc('hour', batch_time) AS hour_start, shipping_mode, count(*) AS documents,
       sum(copies - 1)::BIGINT AS repeats_dropped, sum(orders)::BIGINT AS order_count,
       sum(risk * orders) FILTER (isfinite(risk)) / nullif(sum(orders) FILTER (isfinite(risk)), 0) AS avg_risk,
       sum(km * orders) FILTER (isfinite(km)) / nullif(sum(orders) FILTER (isfinite(km)), 0) AS avg_distance
FROM (SELECT batch_time, shipping_mode, avg_risk AS risk, avg_distance AS km, order_count AS orders,
             count(*) AS copies
      FROM stats_log GROUP BY ALL)
GROUP BY hour_start, shipping_mode
"""

REBUILT_STATS = f"""
SELECT time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS batch_time, shipping_mode,
       count(*) AS order_count, avg(prediction) AS avg_risk, avg(distance) AS avg_distance
FROM ({SCORED_EVENTS}) GROUP BY ALL
"""

STORED_PREDICTIONS = """
SELECT * REPLACE (CASE WHEN isfinite(distance_km) THEN distance_km END AS distance_km) FROM prediction_log
"""

STORED_DOCUMENTS = "SELECT * EXCLUDE (doc_id) FROM stats_log"

DOCUMENTS_WITH_RECENCY_RANK = """
SELECT * REPLACE (CASE WHEN recent_no <= 100 THEN recent_no::INT END AS recent_no)
FROM (SELECT *, row_number() OVER (ORDER BY batch_time DESC, shipping_mode NULLS LAST, doc_id) AS recent_no
      FROM stats_log)
"""
