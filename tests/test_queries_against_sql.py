"""Compare each query that has an exact expected result with its DuckDB reference SQL on the same tables."""

import pytest

from latecast.plans import (
    geocoding,
    geocoding_sql,
    ingest,
    ingest_sql,
    lateness,
    lateness_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    profiling.order_preview: profiling_sql.FIRST_ORDERS,
    profiling.order_profile_report: profiling_sql.COLUMN_PROFILES,
    profiling.identical_columns: profiling_sql.IDENTICAL_COLUMN_PAIRS,
    profiling.drop_identical_columns: profiling_sql.COLUMN_PRUNING_DECISIONS,
    profiling.prune_order_columns: profiling_sql.PRUNED_ORDERS,
    profiling.correlation_matrix: profiling_sql.CORRELATIONS,
    profiling.boxplot_stats: profiling_sql.BOX_PLOTS,
    profiling.outlier_order_items: profiling_sql.OUTLIER_ITEMS,
    profiling.histogram_auto_bins: profiling_sql.HISTOGRAMS,
    profiling.density_curve: profiling_sql.DENSITY_CURVES,
    ingest.order_csv_ingest: ingest_sql.ACCEPTED_RECORDS,
    ingest.order_csv_rejects: ingest_sql.REJECTED_LINES,
    ingest.csv_schema_inference: ingest_sql.INFERRED_TYPES,
    ingest.order_items_upsert: ingest_sql.MERGED_HISTORY,
    ingest.order_events_parse: ingest_sql.EVENT_FIELDS,
    geocoding.distinct_locations: geocoding_sql.DESTINATIONS,
    geocoding.hot_destinations_approx: geocoding_sql.HOT_DESTINATIONS,
    geocoding.geocode_response_parse: geocoding_sql.RESPONSE_OUTCOMES,
    geocoding.geocode_coverage: geocoding_sql.COVERAGE,
    geocoding.geocode_backlog: geocoding_sql.UNRESOLVED_DESTINATIONS,
    geocoding.geocode_conflicts: geocoding_sql.CONFLICTING_DESTINATIONS,
    geocoding.store_position_faults: geocoding_sql.STORE_POSITION_ERRORS,
    geocoding.geocode_orders_export: geocoding_sql.ITEM_COORDINATES,
    geocoding.shipping_distance: geocoding_sql.ITEM_DISTANCES,
    geocoding.gazetteer_upsert: geocoding_sql.STORED_GAZETTEER,
    lateness.late_rate_by_mode: lateness_sql.LATE_RATE_BY_MODE,
    lateness.late_rate_by_distance_band: lateness_sql.LATE_RATE_BY_DISTANCE,
    lateness.monthly_late_trend: lateness_sql.MONTHLY_TREND,
    lateness.riskiest_destinations: lateness_sql.RISKIEST_DESTINATIONS,
    lateness.late_label_audit: lateness_sql.LABEL_AUDIT,
    training.order_feature_table: training_sql.FEATURE_TABLE,
    training.destination_risk_features: training_sql.DESTINATION_FEATURES,
    training.shipping_mode_index: training_sql.MODE_INDEX_COMPARISON,
    scoring.score_order_history: scoring_sql.ORDER_SCORES,
    scoring.score_requests: scoring_sql.REQUEST_VERDICTS,
    scoring.request_rule_violations: scoring_sql.RULE_VIOLATIONS,
    scoring.request_mode_comparison: scoring_sql.RISK_IN_EVERY_MODE,
    scoring.export_standard_model: scoring_sql.REQUEST_RISKS,
    scoring.classification_metrics: scoring_sql.CLASSIFICATION_METRICS,
    scoring.roc_auc_exact: scoring_sql.AREA_UNDER_ROC,
    scoring.threshold_sweep: scoring_sql.FLAGGED_BY_THRESHOLD,
    scoring.risk_calibration: scoring_sql.CALIBRATION,
    scoring.model_quality_by_segment: scoring_sql.QUALITY_BY_SEGMENT,
    scoring.mode_encoding_skew: scoring_sql.ENCODING_SKEW,
    scoring.missing_feature_impact: scoring_sql.MISSING_FEATURE_IMPACT,
    scoring.feature_drift: scoring_sql.FEATURE_DRIFT,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)
