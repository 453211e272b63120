"""DuckDB reference queries for `latecast.plans.geocoding`."""

from latecast.plans.inputs_sql import (
    GAZETTEER,
    GEOCODED_ORDERS,
    LOCATION_KEY,
    PARSED_RESPONSES,
    distance_km,
)

DESTINATIONS = f"""
SELECT {LOCATION_KEY} AS location_str, count(*) AS item_count
FROM order_items WHERE location_str IS NOT NULL GROUP BY location_str
"""

HOT_DESTINATIONS = f"""
SELECT location_str, item_count AS estimated_rows, (sum(item_count) OVER ())::BIGINT AS total_rows
FROM ({DESTINATIONS}) QUALIFY 200 * item_count >= total_rows
"""

RESPONSE_OUTCOMES = f"SELECT * EXCLUDE (requested_at) FROM ({PARSED_RESPONSES})"

COVERAGE = f"""
SELECT count(*) AS row_count, count(dest_lat) AS located_rows, row_count - located_rows AS failed_rows,
       row_count - count(location_str) AS keyless_rows,
       100 * located_rows / nullif(row_count, 0) AS located_pct,
       100 * failed_rows / nullif(row_count, 0) AS failed_pct
FROM ({GEOCODED_ORDERS})
"""

UNRESOLVED_DESTINATIONS = f"""
SELECT location_str, item_count, count(response_id) AS attempts, max(requested_at) AS last_requested_at,
       first(outcome ORDER BY requested_at DESC, response_id DESC) AS last_outcome
FROM ({DESTINATIONS}) LEFT JOIN ({PARSED_RESPONSES}) USING (location_str)
GROUP BY location_str, item_count HAVING count(dest_lat) = 0
"""

CONFLICTING_DESTINATIONS = f"""
SELECT location_str, item_count, count(*) AS usable_replies, count(*) FILTER (km > 10) AS conflicting_replies,
       max(km) AS max_shift_km
FROM (SELECT location_str, {distance_km("r.dest_lat", "r.dest_lon", "g.dest_lat", "g.dest_lon")} AS km
      FROM ({PARSED_RESPONSES}) r JOIN ({GAZETTEER}) g USING (location_str) WHERE outcome = 'ok')
JOIN ({DESTINATIONS}) USING (location_str)
GROUP BY location_str, item_count HAVING max_shift_km > 10
"""

STORE_POSITION_ERRORS = f"""
WITH positions AS (
    SELECT customer_street || ', ' || customer_city || ', ' || customer_state AS store, latitude, longitude,
           CASE WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'missing'
                WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS unusable
    FROM order_items WHERE store IS NOT NULL
), usual AS (
    SELECT store, latitude AS lat, longitude AS lon FROM positions WHERE unusable IS NULL
    GROUP BY store, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY count(*) DESC, latitude, longitude) = 1
), compared AS (
    SELECT store, {distance_km("latitude", "longitude", "lat", "lon")} AS km,
           coalesce(unusable, CASE WHEN km > 10 THEN if(latitude = lon AND longitude = lat, 'swapped', 'elsewhere') END)
               AS fault
    FROM positions LEFT JOIN usual USING (store)
)
SELECT store, fault, count(*) AS row_count, max(km) AS max_error_km FROM compared WHERE fault IS NOT NULL GROUP BY ALL
"""

ITEM_COORDINATES = (
    f"SELECT order_item_id, location_str, dest_lat, dest_lon FROM ({GEOCODED_ORDERS})"
)

ITEM_DISTANCES = (
    f"SELECT order_item_id, distance AS distance_km FROM ({GEOCODED_ORDERS})"
)

STORED_GAZETTEER = f"""
SELECT location_str, dest_lat, dest_lon, resolved_at, attempts, usable_replies
FROM (SELECT location_str, count(*) AS attempts, count(dest_lat) AS usable_replies
      FROM ({PARSED_RESPONSES}) WHERE location_str IS NOT NULL GROUP BY location_str)
LEFT JOIN ({GAZETTEER}) USING (location_str)
"""
