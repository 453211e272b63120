"""Test how the order replay job reads back its prediction and stats logs."""

from unittest import mock

import pytest
from latecast.jobs.rehearsal import replay_orders
from latecast.plans.inputs import load_gazetteer, read_orders, load_saved_model
from latecast.sources.logs import FileBatchLog
from latecast.sources.tables import read_report
from tests.compare import assert_rows_equal


def run_order_replay(spark, data_dir, folder):
    return replay_orders(
        read_orders(spark, data_dir),
        load_gazetteer(spark, data_dir),
        load_saved_model(spark, data_dir),
        folder,
    )


def test_replay_reports_unreadable_prediction_log_before_raising(
    spark, awkward_dir, folder
):
    with mock.patch.object(FileBatchLog, "read", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_order_replay(spark, awkward_dir, folder)
    health_df = read_report(folder, "health").select("sink", "healthy", "overall")
    assert_rows_equal(
        health_df, [("prediction_log", False, "failed"), ("stats_log", True, "failed")]
    )
