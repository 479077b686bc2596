"""Test the on-disk size of the stored training data."""

from pyspark.sql import functions as F

from keelson.model.training import CATEGORY_FEATURES, NUMERIC_FEATURES, training_rows
from keelson.plans.fleet import Fleet
from tests.support import assert_same_rows, to_local_path


def test_training_rows_are_stored_losslessly_in_under_two_bytes_per_value(
    spark, tmp_path
):
    # Synthetic cleaned daily rows, with readings to one decimal place and some nulls.
    numeric_cols = {
        name: F.expr(f"nullif(pmod(hash(id, '{name}'), 100), 0) / 10 + 6")
        for name in NUMERIC_FEATURES
    }
    categorical_cols = {
        name: F.expr(f"concat('{name}', nullif(id % 7, 0))")
        for name in CATEGORY_FEATURES
    }
    daily_df = spark.range(0, 5000, 1, 1).withColumns(numeric_cols | categorical_cols)
    fleet = Fleet(spark, str(tmp_path))
    fleet.clean = daily_df.selectExpr(
        "*",
        "int(id) day",
        "id % 3 = 0 steady",
        "40D + id % 9 foc_eq24",
        "false speed_suspect",
    )
    stored_df = fleet.stored_training
    assert_same_rows(
        stored_df, training_rows(fleet.clean).select(*stored_df.columns), tolerance=0
    )
    assert (
        0
        < sum(to_local_path(path).stat().st_size for path in stored_df.inputFiles())
        < 2 * 5000 * len(stored_df.columns)
    )
