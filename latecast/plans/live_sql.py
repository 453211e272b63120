"""DuckDB reference queries for the `latecast.plans.live` results that are independent of batch boundaries."""

from latecast.plans.inputs_sql import (
    CSV_RECORDS,
    KNOWN_MODES,
    GEOCODED_ORDERS,
    ORDER_TIME,
    PARSED_EVENTS,
    SCORED_EVENTS,
    SCORED_ORDERS,
    with_risk,
)

PREDICTIONS = f"""
SELECT event_time, quantity, distance, shipping_mode, prediction AS late_risk_prediction FROM ({SCORED_EVENTS})
"""

PREDICTIONS_BY_LINE = f"""
SELECT line_id, event_time, shipping_mode, prediction AS late_risk_prediction FROM ({SCORED_EVENTS})
"""

QUARANTINED_LINES = (
    f"SELECT line_id, line_text, reason FROM ({PARSED_EVENTS}) WHERE reason IS NOT NULL"
)

COUNTS_PER_SINK = f"""
SELECT unnest(['predictions', 'statistics']) AS sink, shipping_mode, count(*) AS order_count,
       sum(prediction)::BIGINT AS flagged_count
FROM ({SCORED_EVENTS}) GROUP BY shipping_mode
"""

MARKET_TOTALS = f"""
SELECT market, shipping_mode, count(*) AS order_count, sum(prediction)::BIGINT AS flagged_count,
       sum(coalesce(sales, 0)) AS total_sales, sum(coalesce(sales, 0) * risk) AS sales_at_risk,
       max(event_time) AS last_event_time
FROM ({SCORED_EVENTS}) GROUP BY market, shipping_mode
"""

MINUTE_WINDOWS = f"""
SELECT date_trunc('minute', event_time) AS window_start, shipping_mode, count(*) AS order_count,
       avg(prediction) AS avg_risk, avg(distance) AS avg_distance
FROM ({SCORED_EVENTS}) WHERE abs(epoch_us(received_at) - epoch_us(event_time)) <= 600000000 GROUP BY ALL
"""

SLIDING_MARKET_RISK = f"""
SELECT date_trunc('minute', received_at) - to_minutes(back) AS window_start, market, count(*) AS order_count,
       sum(prediction)::BIGINT AS flagged_count, avg(risk) AS mean_risk,
       first(line_id ORDER BY round(risk, 9) DESC, line_id) AS top_line_id
FROM ({SCORED_EVENTS}), range(5) minutes(back) GROUP BY window_start, market
"""

FEED_QUALITY = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS line_count, count(reason) AS rejected_count,
       count(delay) FILTER (coalesce(shipping_mode, '') NOT IN {KNOWN_MODES}) AS unknown_mode_count,
       count(*) FILTER (delay > 5000000) AS late_count, count(*) FILTER (delay < 0) AS early_count,
       max(delay) AS max_delay_micros
FROM (SELECT *, CASE WHEN reason IS NULL THEN epoch_us(received_at) - epoch_us(event_time) END AS delay
      FROM ({PARSED_EVENTS}))
GROUP BY hour_start
"""

DEDUPLICATED_LINES = """
WITH marked AS (
    SELECT *, coalesce(received_at >= lag(received_at) OVER equal_lines + INTERVAL 10 MINUTE, true) AS kept
    FROM order_event_lines WINDOW equal_lines AS (PARTITION BY line_text ORDER BY received_at, line_id)
), chained AS (
    SELECT *, sum(kept::INT) OVER (PARTITION BY line_text ORDER BY received_at, line_id) AS chain_no FROM marked
)
SELECT min(line_id) FILTER (kept) AS line_id, min(received_at) AS received_at, count(*) AS copies
FROM chained GROUP BY line_text, chain_no
"""

HIGH_RISK_RUNS = """
WITH readings AS (
    SELECT shipping_mode, batch_time, max(avg_risk) FILTER (isfinite(avg_risk)) AS risk
    FROM stats_log GROUP BY shipping_mode, batch_time
), marked AS (
    SELECT *, lag(risk) OVER in_time > 0.5
              AND batch_time <= lag(batch_time) OVER in_time + INTERVAL 60 SECOND AS continues
    FROM readings WINDOW in_time AS (PARTITION BY shipping_mode ORDER BY batch_time)
), numbered AS (
    SELECT *, sum((continues IS NOT TRUE)::INT) OVER (PARTITION BY shipping_mode ORDER BY batch_time) AS run_no
    FROM marked WHERE risk > 0.5
)
SELECT shipping_mode, min(batch_time) AS started_at, list(batch_time ORDER BY batch_time)[3] AS alerted_at,
       max(batch_time) AS ended_at, count(*) AS readings, max(risk) AS peak_risk
FROM numbered GROUP BY shipping_mode, run_no HAVING count(*) >= 3
"""

DELIVERY_SCORES = f"""
WITH order_items AS (SELECT * FROM ({CSV_RECORDS}) WHERE reason IS NULL)
SELECT line_id, order_item_id, coalesce(s.distance, 0) AS distance, s.distance IS NOT NULL AS distance_known,
       risk, prediction
FROM ({with_risk(GEOCODED_ORDERS)}) s
"""

REPLAYED_ORDERS = f"""
SELECT shipping_mode, count(*) AS logged_orders, sum(prediction)::BIGINT AS flagged_orders,
       count(*) AS stats_orders, avg(prediction) AS avg_risk, avg(distance) AS avg_distance
FROM ({SCORED_ORDERS})
WHERE {ORDER_TIME} IS NOT NULL AND days_scheduled IS NOT NULL AND category_id IS NOT NULL
      AND quantity IS NOT NULL AND distance IS NOT NULL
GROUP BY shipping_mode
"""
