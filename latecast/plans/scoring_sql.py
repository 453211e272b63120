"""DuckDB SQL reference queries for the plans in `latecast.plans.scoring` that have exact results."""

from latecast.plans.inputs_sql import (
    KNOWN_MODES,
    GEOCODED_ORDERS,
    ORDERS_WITH_FITTED_INDEX,
    SCORED_ORDERS,
    SERVING_INDEX,
    VALID_EVENTS,
    with_risk,
)

ORDER_SCORES = f"SELECT order_item_id, label, risk, prediction FROM ({SCORED_ORDERS})"

_VALIDATED_FIELDS = f"""
SELECT request_id, field_no, field_name,
       CASE WHEN v IS NULL THEN 'missing' WHEN NOT isfinite(v) THEN 'not_finite'
            WHEN v < lowest THEN 'too_low' WHEN v > highest THEN 'too_high' END AS violation
FROM scoring_requests,
     (VALUES (1, 'days_scheduled', days_scheduled::DOUBLE, 0, 60), (2, 'category_id', category_id, 1, 100),
             (3, 'quantity', quantity, 1, 1000), (4, 'distance_km', distance_km, 0, NULL)
     ) rules(field_no, field_name, v, lowest, highest)
UNION ALL
SELECT request_id, 5, 'shipping_mode',
       CASE WHEN shipping_mode IS NULL THEN 'missing' WHEN shipping_mode NOT IN {KNOWN_MODES} THEN 'unknown' END
FROM scoring_requests
"""

RULE_VIOLATIONS = f"SELECT request_id, field_name, violation FROM ({_VALIDATED_FIELDS}) WHERE violation IS NOT NULL"

_VALID_REQUESTS = f"""
SELECT *, distance_km AS distance FROM scoring_requests ANTI JOIN ({RULE_VIOLATIONS}) USING (request_id)
"""

REQUEST_VERDICTS = f"""
SELECT request_id, NULL AS reject_reason, CASE WHEN p > 0.5 THEN 'late' ELSE 'on_time' END AS verdict,
       round(100 * greatest(p, 1 - p), 1) AS confidence_pct, round(p, 4) AS risk, floor(100 * p)::INT AS risk_pct
FROM (SELECT request_id, risk AS p FROM ({with_risk(_VALID_REQUESTS)}))
UNION ALL
SELECT request_id, arg_min(field_name, field_no), NULL, NULL, NULL, NULL
FROM ({_VALIDATED_FIELDS}) WHERE violation IS NOT NULL GROUP BY request_id
"""

REQUEST_RISKS = (
    f"SELECT request_id, risk, prediction FROM ({with_risk(_VALID_REQUESTS)})"
)

_REQUESTS_IN_EVERY_MODE = f"""
SELECT * REPLACE (other AS shipping_mode), other = r.shipping_mode AS is_requested
FROM ({_VALID_REQUESTS}) r, (SELECT unnest(list_value{KNOWN_MODES}) AS other)
"""

RISK_IN_EVERY_MODE = f"""
SELECT request_id, shipping_mode, risk, CASE WHEN risk > 0.5 THEN 'late' ELSE 'on_time' END AS verdict,
       is_requested, max(risk) FILTER (is_requested) OVER (PARTITION BY request_id) AS requested_risk
FROM ({with_risk(_REQUESTS_IN_EVERY_MODE)})
"""

_LABELLED_SCORES = f"""
SELECT market, shipping_mode, label, risk, prediction FROM ({SCORED_ORDERS}) WHERE label IN (0, 1)
"""

CLASSIFICATION_METRICS = f"""
WITH scores AS ({_LABELLED_SCORES}), classes AS (
    SELECT count(*) FILTER (label = class) / count(*) AS weight,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(count(*) FILTER (label = class), 0), 0) AS r
    FROM scores, range(2) both_classes(class) GROUP BY class
)
SELECT count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
       avg((prediction = label)::INT) AS accuracy,
       (SELECT sum(weight * p) FROM classes) AS weighted_precision,
       (SELECT sum(weight * r) FROM classes) AS weighted_recall,
       (SELECT sum(weight * coalesce(2 * p * r / nullif(p + r, 0), 0)) FROM classes) AS weighted_f1
FROM scores
"""

# Compute AUC via the Mann-Whitney U statistic, using the mean ranks of the positive (late) rows.
_RANKED_SCORES = """
SELECT *, rank() OVER (PARTITION BY {segment} ORDER BY round(risk, 9))
          + (count(*) OVER (PARTITION BY {segment}, round(risk, 9)) - 1) / 2 AS mean_rank
FROM scores
"""
_AUC = "(sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"

AREA_UNDER_ROC = f"""
WITH scores AS ({_LABELLED_SCORES})
SELECT count(*) FILTER (label = 1) AS late_count, count(*) FILTER (label = 0) AS on_time_count, {_AUC} AS auc
FROM ({_RANKED_SCORES.format(segment="true")})
"""

QUALITY_BY_SEGMENT = f"""
WITH scores AS ({_LABELLED_SCORES})
SELECT market, shipping_mode, count(*) AS row_count, avg(label) AS late_rate, avg(prediction) AS flagged_rate,
       avg((label = prediction)::INT) AS accuracy, {_AUC} AS auc
FROM ({_RANKED_SCORES.format(segment="market, shipping_mode")}) GROUP BY market, shipping_mode
"""

FLAGGED_BY_THRESHOLD = f"""
SELECT pct::INT AS threshold_pct, count(*) FILTER (risk > pct / 100) AS flagged_count,
       count(*) FILTER (risk > pct / 100 AND label = 1) AS caught_count,
       count(*) FILTER (risk <= pct / 100 AND label = 1) AS missed_count,
       caught_count / nullif(flagged_count, 0) AS late_precision,
       caught_count / nullif(caught_count + missed_count, 0) AS late_recall
FROM range(101) thresholds(pct) LEFT JOIN ({_LABELLED_SCORES}) ON true GROUP BY pct
"""

CALIBRATION = f"""
SELECT least(floor(10 * risk), 9)::INT AS risk_band, count(*) AS row_count, avg(risk) AS mean_risk,
       avg(label) AS late_rate, avg((risk - label) ** 2) AS brier_score
FROM ({_LABELLED_SCORES}) GROUP BY risk_band
"""

_SERVING_SCORES = f"""
SELECT * RENAME (risk AS served_risk, prediction AS served) FROM ({with_risk(ORDERS_WITH_FITTED_INDEX)})
"""

ENCODING_SKEW = f"""
SELECT shipping_mode, count(*) AS row_count, avg(served_risk) AS serving_risk, avg(risk) AS fitted_risk,
       count(*) FILTER (served = 0 AND prediction = 1) AS newly_flagged,
       count(*) FILTER (served = 1 AND prediction = 0) AS newly_cleared
FROM ({with_risk(_SERVING_SCORES, mode_index="fitted_index")}) GROUP BY shipping_mode
"""

MISSING_FEATURE_IMPACT = f"WITH served AS ({_SERVING_SCORES}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) FILTER (NOT known) AS missing_rows,
               count(*) FILTER (known) AS known_rows,
               count(*) FILTER (known AND served != prediction) AS flipped_rows,
               avg(served_risk) FILTER (known) AS mean_risk, avg(risk) FILTER (known) AS mean_risk_zeroed
        FROM ({with_risk(f"SELECT * REPLACE (0 AS {name}), s.{name} IS NOT NULL AS known FROM served s")})"""
    for name in ("days_scheduled", "category_id", "quantity", "distance")
)

_FEATURE_BUCKETS = f"""
SELECT unnest(['days_scheduled', 'category_id', 'quantity', 'mode_index', 'distance']) AS feature,
       unnest([coalesce(days_scheduled, 0), coalesce(category_id, 0), coalesce(quantity, 0), {SERVING_INDEX},
               greatest(-1, least(40, floor(coalesce(distance, 0) / 500)))::INT]) AS bucket
"""

FEATURE_DRIFT = f"""
WITH counts AS (
    SELECT feature, bucket, count(*) FILTER (NOT live) AS history_count, count(*) FILTER (live) AS live_count
    FROM ({_FEATURE_BUCKETS}, false AS live FROM ({GEOCODED_ORDERS})
          UNION ALL {_FEATURE_BUCKETS}, true FROM ({VALID_EVENTS}))
    GROUP BY feature, bucket
), shares AS (
    SELECT *, (history_count + 0.5) / (sum(history_count) OVER f + 0.5 * count(*) OVER f) AS h,
              (live_count + 0.5) / (sum(live_count) OVER f + 0.5 * count(*) OVER f) AS l
    FROM counts WINDOW f AS (PARTITION BY feature)
)
SELECT * EXCLUDE (h, l), sum((l - h) * ln(l / h)) OVER (PARTITION BY feature) AS psi FROM shares
"""
