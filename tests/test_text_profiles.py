"""Test that profiling text columns in Arrow batches matches Spark's built-in aggregates."""

from latecast.operators.profiling import profile_columns
from tests.compare import collect_rows


def test_batched_text_profile_matches_spark_aggregates(spark, capsys):
    # The strings are synthetic, and one is deliberately invalid UTF-8.
    df = spark.range(45_000, numPartitions=3).selectExpr(
        "IF(id % 7 = 0, NULL, string(hash(id))) AS code",
        "array('', 'z ', 'Z', '\uffee', '\U0001f600')[int(id % 5)] AS symbol",
        "IF(id = 44000, string(unhex('FF00')), NULL) AS broken",
        "string(NULL) AS unused",
        "id > 5 AS flag",
    )
    profile_df = profile_columns(df).orderBy("column_no")
    agg_exprs = (
        "count_if({0} IS NULL)",
        "count({0})",
        "hex(min(string({0})))",
        "hex(max(string({0})))",
    )
    expected = [
        tuple(df.selectExpr([expr.format(name) for expr in agg_exprs]).first())
        for name in df.columns
    ]
    assert (
        collect_rows(
            profile_df.selectExpr(
                "null_count", "value_count", "hex(min_text)", "hex(max_text)"
            )
        )
        == expected
    )
    profile_df.explain()
    assert "MapInArrow" in capsys.readouterr().out
