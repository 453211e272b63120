"""DuckDB SQL reference queries for `latecast.plans.profiling`."""

from itertools import product

from latecast.schemas import (
    CORRELATION_COLUMNS,
    DISTRIBUTION_COLUMNS,
    ORDER_ITEMS,
    STRING,
)

FIRST_ORDERS = """
SELECT (row_number() OVER (ORDER BY order_item_id))::INT AS row_no, * FROM order_items QUALIFY row_no <= 100
"""

_NUMBER_PROFILE = """
SELECT '{name}' AS column_name, {number} AS column_no, count(*) - count({name}) AS null_count,
       count({name}) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_number,
       max(x) AS max_number, NULL AS min_text, NULL AS max_text
FROM (SELECT {name}, CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS x FROM order_items)
"""
_TEXT_PROFILE = """
SELECT '{name}', {number}, count(*) - count({name}), count({name}), NULL, NULL, NULL, NULL,
       min({name}), max({name})
FROM order_items
"""
COLUMN_PROFILES = " UNION ALL ".join(
    (_TEXT_PROFILE if field.dataType == STRING else _NUMBER_PROFILE).format(
        name=field.name, number=column_no
    )
    for column_no, field in enumerate(ORDER_ITEMS, start=1)
)

_COLUMN_CONTENTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {column_no} AS column_no, count({name}) AS value_count,
               list({name}::VARCHAR ORDER BY order_item_id) AS content FROM order_items"""
    for column_no, name in enumerate(ORDER_ITEMS.names, start=1)
)

IDENTICAL_COLUMN_PAIRS = f"""
WITH contents AS ({_COLUMN_CONTENTS})
SELECT a.column_name AS column_a, b.column_name AS column_b
FROM contents a JOIN contents b ON a.content IS NOT DISTINCT FROM b.content AND a.column_no < b.column_no
"""

COLUMN_PRUNING_DECISIONS = f"""
SELECT column_name, column_no, first(column_no) OVER same = column_no AS kept,
       first(column_name) OVER same AS kept_as, value_count
FROM ({_COLUMN_CONTENTS}) WINDOW same AS (PARTITION BY content ORDER BY column_no)
"""

PRUNED_ORDERS = """
SELECT payment_type, days_scheduled, benefit_per_order, late_delivery_risk, category_id, customer_city,
       customer_country, customer_segment, customer_state, customer_zipcode, department_id, latitude,
       longitude, market, order_city, order_country, order_date, discount, discount_rate, profit_ratio,
       quantity, sales, order_region, order_state, product_price, shipping_mode
FROM order_items
"""

CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
        FROM order_items WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in product(CORRELATION_COLUMNS, repeat=2)
)

_FINITE_VALUES = " UNION ALL ".join(
    f"SELECT order_item_id, '{name}' AS column_name, {name}::DOUBLE AS v FROM order_items WHERE isfinite({name})"
    for name in DISTRIBUTION_COLUMNS
)
_VALUES_AND_STATS_CTE = f"""
WITH vals AS ({_FINITE_VALUES}), figures AS (
    SELECT column_name, count(*) AS n, min(v) AS lo, max(v) - min(v) AS span, stddev_samp(v) AS spread,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM vals GROUP BY column_name
), placed AS (
    SELECT *, CASE WHEN v < low_fence - 1e-9 THEN 'low' WHEN v > high_fence + 1e-9 THEN 'high' END AS side
    FROM vals JOIN figures USING (column_name)
)
"""

BOX_PLOTS = f"""
{_VALUES_AND_STATS_CTE}
SELECT column_name, count(v) AS value_count, min(q1) AS q1, min(q2) AS median, min(q3) AS q3,
       min(v) FILTER (side IS NULL) AS whisker_low, max(v) FILTER (side IS NULL) AS whisker_high,
       count(*) FILTER (side = 'low') AS low_outliers, count(*) FILTER (side = 'high') AS high_outliers
FROM (SELECT unnest({list(DISTRIBUTION_COLUMNS)}) AS column_name) LEFT JOIN placed USING (column_name)
GROUP BY column_name
"""

OUTLIER_ITEMS = f"""
{_VALUES_AND_STATS_CTE}
SELECT DISTINCT order_item_id, column_name, v AS observed, side,
       CASE side WHEN 'low' THEN low_fence ELSE high_fence END AS fence
FROM placed WHERE side IS NOT NULL
"""

HISTOGRAMS = f"""
{_VALUES_AND_STATS_CTE}, binned AS (
    SELECT *, least(span / (log2(n) + 1), nullif(2 * (q3 - q1) / pow(n, 1 / 3), 0)) AS width,
           CASE WHEN span = 0 THEN 1 ELSE ceil(span / width)::BIGINT END AS bin_count,
           CASE WHEN span = 0 THEN 0 ELSE least(floor(bin_count * (v - lo) / span)::BIGINT, bin_count - 1) END
               AS bin_no
    FROM placed
)
SELECT column_name, bin_no, bin_count, lo + bin_no * span / bin_count AS bin_start,
       lo + (bin_no + 1) * span / bin_count AS bin_end, count(*) AS value_count
FROM binned GROUP BY ALL
"""

DENSITY_CURVES = f"""
{_VALUES_AND_STATS_CTE}, kernels AS (
    SELECT column_name, point_no::INT AS point_no, lo + point_no * span / 199 AS x,
           spread * pow(n, -0.2) AS h, exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi())) AS kernel
    FROM placed, range(200) points(point_no) WHERE span > 0
)
SELECT column_name, point_no, x, CASE WHEN avg(kernel) < 1e-12 THEN 0 ELSE avg(kernel) END AS density
FROM kernels GROUP BY column_name, point_no, x
"""
