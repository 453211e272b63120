"""DuckDB SQL reference queries for the plans in `latecast.plans.training` that have exact results."""

from latecast.plans.inputs_sql import (
    LABELLED,
    FITTED_MODE_INDICES,
    ORDER_TIME,
    ORDERS_WITH_FITTED_INDEX,
    SERVING_INDEX,
)

FEATURE_TABLE = f"""
SELECT order_item_id, coalesce(days_scheduled, 0) AS days_scheduled, coalesce(category_id, 0) AS category_id,
       coalesce(quantity, 0) AS quantity, fitted_index::DOUBLE AS mode_index, coalesce(distance, 0) AS distance,
       late_delivery_risk
FROM ({ORDERS_WITH_FITTED_INDEX})
"""

MODE_INDEX_COMPARISON = f"""
SELECT *, {SERVING_INDEX} AS serving_index, fitted_index = serving_index AS agrees FROM ({FITTED_MODE_INDICES})
"""

DESTINATION_FEATURES = f"""
WITH items AS (
    SELECT DISTINCT order_item_id, order_zipcode, order_city, order_state, order_country, late_delivery_risk,
           {ORDER_TIME} AS ordered_at, {ORDER_TIME.replace("order_date", "shipping_date")} AS shipped_at
    FROM order_items
)
SELECT i.order_item_id, i.order_zipcode IS NULL AS is_zip_code_missing,
       count(*) FILTER (o.order_city = i.order_city) AS city_items,
       avg(o.late_delivery_risk) FILTER (o.order_city = i.order_city) AS city_risk_encoded,
       count(o.order_item_id) AS state_items, avg(o.late_delivery_risk) AS state_risk_encoded
FROM items i LEFT JOIN (FROM items WHERE {LABELLED}) o
  ON o.order_state = i.order_state AND o.order_country = i.order_country
 AND o.ordered_at < i.ordered_at AND o.shipped_at < i.ordered_at
GROUP BY ALL
"""
