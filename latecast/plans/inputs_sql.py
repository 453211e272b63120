"""SQL expressions and subqueries shared by the DuckDB reference queries."""

from latecast.schemas import DOUBLE, ORDER_FIELDS, STRING

LOCATION_KEY = "order_city || ', ' || order_state || ', ' || order_country"
LABELLED = "late_delivery_risk IN (0, 1)"
KNOWN_MODES = "('Standard Class', 'First Class', 'Second Class', 'Same Day')"
SERVING_INDEX = """
CASE shipping_mode WHEN 'First Class' THEN 1 WHEN 'Second Class' THEN 2 WHEN 'Same Day' THEN 3 ELSE 0 END
"""
ORDER_TIME = r"""
CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') AND order_date NOT LIKE '%/0000 %'
     THEN try_strptime(order_date, '%-m/%-d/%Y %-H:%M') END
"""
INTEGER_PATTERN = r"'[+-]?\d+'"
DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

_ISO_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""
    CASE WHEN isfinite({lat1}) AND isfinite({lon1}) AND isfinite({lat2}) AND isfinite({lon2})
         THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
              pow(sin(radians({lat2} - {lat1}) / 2), 2)
              + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))) END
    """


def _json_object(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END"


def _json_number(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc->>'{path}')::DOUBLE END"


def _json_integer(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc->>'{path}' AS INT) END"


PARSED_RESPONSES = f"""
SELECT response_id, location_str, requested_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 'ok'
            WHEN json_type(doc, '$.features') = 'ARRAY' AND json_array_length(doc, '$.features') = 0
                THEN 'no_match'
            ELSE 'bad_body' END AS outcome,
       CASE WHEN outcome = 'ok' THEN lat END AS dest_lat,
       CASE WHEN outcome = 'ok' THEN lon END AS dest_lon
FROM (SELECT *, {_json_number("$.features[0].geometry.coordinates[0]")} AS lon,
                {_json_number("$.features[0].geometry.coordinates[1]")} AS lat
      FROM (SELECT *, {_json_object("response_body")} AS doc FROM geocode_responses))
"""

GAZETTEER = f"""
SELECT location_str, dest_lat, dest_lon, requested_at AS resolved_at
FROM ({PARSED_RESPONSES}) WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY location_str ORDER BY requested_at DESC, response_id DESC) = 1
"""

GEOCODED_ORDERS = f"""
SELECT *, {distance_km("latitude", "longitude", "dest_lat", "dest_lon")} AS distance
FROM (SELECT *, {LOCATION_KEY} AS location_str FROM order_items) LEFT JOIN ({GAZETTEER}) USING (location_str)
"""

FITTED_MODE_INDICES = """
SELECT shipping_mode, count(*) AS row_count,
       (row_number() OVER (ORDER BY shipping_mode IS NULL, count(*) DESC, shipping_mode) - 1)::INT AS fitted_index
FROM order_items GROUP BY shipping_mode
"""

ORDERS_WITH_FITTED_INDEX = f"""
SELECT o.*, fitted_index
FROM ({GEOCODED_ORDERS}) o JOIN ({FITTED_MODE_INDICES}) m ON o.shipping_mode IS NOT DISTINCT FROM m.shipping_mode
"""

PARSED_EVENTS = f"""
SELECT line_id, received_at, line_text,
       CASE WHEN regexp_full_match(stamp, {_ISO_TIMESTAMP_PATTERN}) AND stamp NOT LIKE '0000%'
            THEN try_cast(stamp AS TIMESTAMP) END AS event_time,
       {_json_integer('$."Days for shipment (scheduled)"')} AS days_scheduled,
       {_json_integer('$."Category Id"')} AS category_id,
       {_json_integer('$."Order Item Quantity"')} AS quantity,
       doc->>'$."Shipping Mode"' AS shipping_mode,
       CASE WHEN isfinite(km) THEN km END AS distance,
       doc->>'$.Market' AS market,
       CASE WHEN isfinite(amount) THEN amount END AS sales,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN event_time IS NULL THEN 'event_time'
            WHEN days_scheduled IS NULL THEN 'days_scheduled'
            WHEN category_id IS NULL THEN 'category_id'
            WHEN quantity IS NULL THEN 'quantity'
            WHEN distance IS NULL THEN 'distance' END AS reason
FROM (SELECT *, doc->>'$.timestamp' AS stamp,
             {_json_number("$.distance")} AS km, {_json_number("$.Sales")} AS amount
      FROM (SELECT *, {_json_object("line_text")} AS doc FROM order_event_lines))
"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

CSV_FIELDS = f"""
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*')
            THEN [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                  FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
FROM order_csv_lines WHERE line_text != '' AND NOT starts_with(line_text, 'Order Item Id,')
"""

_INVALID_FIELD_CASES = " ".join(
    f"""WHEN fields[{index}] IS NOT NULL AND NOT coalesce(
            regexp_full_match(fields[{index}], {DECIMAL_PATTERN if data_type == DOUBLE else INTEGER_PATTERN})
            AND isfinite(try_cast(fields[{index}] AS {data_type.simpleString()})), false) THEN '{name}'"""
    for index, (name, data_type, _) in enumerate(ORDER_FIELDS, start=1)
    if data_type != STRING
)
_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{index}] AS {data_type.simpleString()}) AS {name}"
    for index, (name, data_type, _) in enumerate(ORDER_FIELDS, start=1)
)

CSV_RECORDS = f"""
SELECT line_id, file_name, delivered_at, {_TYPED_FIELDS},
       CASE WHEN len(fields) IS DISTINCT FROM 53 THEN 'bad_shape'
            WHEN fields[1] IS NULL THEN 'missing_id'
            WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN unfit END AS column_name
FROM (SELECT *, CASE {_INVALID_FIELD_CASES} END AS unfit FROM ({CSV_FIELDS}))
"""


def with_risk(source_sql: str, mode_index: str = SERVING_INDEX) -> str:
    """Build SQL that adds ``risk`` and ``prediction`` to each row by traversing every tree in the forest."""
    return f"""
    WITH RECURSIVE inputs AS (
        SELECT *, [coalesce(days_scheduled, 0), coalesce(category_id, 0), coalesce(quantity, 0),
                   {mode_index}, coalesce(distance, 0)]::DOUBLE[] AS x
        FROM ({source_sql})
    ), nodes AS (
        SELECT tree_id, unnest(nodes, recursive := true) FROM forest_trees
    ), walk AS (
        SELECT x, tree_id, 0 AS node_no FROM (SELECT DISTINCT x FROM inputs), forest_trees
        UNION ALL
        SELECT x, tree_id, CASE WHEN x[feature_index + 1] <= threshold THEN left_no ELSE right_no END
        FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature_index >= 0
    ), risks AS (
        SELECT x, sum(late_count / (on_time_count + late_count) ORDER BY tree_id) / count(*) AS risk
        FROM walk JOIN nodes USING (tree_id, node_no) WHERE feature_index < 0 GROUP BY x
    )
    SELECT * EXCLUDE (x), (risk > 0.5)::INT AS prediction FROM inputs JOIN risks USING (x)
    """


VALID_EVENTS = f"SELECT * FROM ({PARSED_EVENTS}) WHERE reason IS NULL"
SCORED_EVENTS = with_risk(VALID_EVENTS)
SCORED_ORDERS = with_risk(
    f"SELECT *, late_delivery_risk AS label FROM ({GEOCODED_ORDERS})"
)
