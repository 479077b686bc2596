"""Test that cross-validation folds and holdout days are selected exactly, without shuffling the training rows."""

import pytest
from pyspark.sql import functions as F

from keelson.model import validation
from tests.support import assert_same_rows, make_df


@pytest.fixture
def days(spark):
    """Yield synthetic daily records before and after day 0, with automatic broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    columns = [
        "elt(id % 3 + 1, 'A', 'B', NULL) ship_id",
        "int(id DIV 3 - 100) day",
        "id % 7 > 0 steady",
        "id foc_eq24",
    ]
    yield spark.range(0, 900, 1, 1).selectExpr(*columns)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def events(spark):
    rows = [
        (1, "A", -70),
        (2, "A", 40),
        (3, "A", 62),
        (4, "B", -2),
        (5, "B", None),
        (6, "B", 2**31 - 2),
    ]
    return make_df(
        spark, "event_id long, ship_id string, event_day int", rows
    ).coalesce(1)


def is_shuffled(df) -> bool:
    return "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()


class RowCountModel:
    """Stub model that predicts its training row count."""

    def __init__(self, train_df):
        assert not is_shuffled(train_df)
        self.n_rows = train_df.count()

    def predict(self, df, output_col: str):
        return df.withColumn(output_col, F.lit(self.n_rows))


def test_event_fold_excludes_only_its_own_windows(days, events):
    predictions = validation.cross_validate_by_event(
        days, events.filter("event_id < 6"), RowCountModel
    ).collect()
    window_starts = {1: ("A", -70), 2: ("A", 40), 3: ("A", 62), 4: ("B", -2)}
    steady_days = days.filter("steady").collect()
    expected = [
        (event_id, d.day)
        for event_id, (ship, start) in window_starts.items()
        for d in steady_days
        if d.ship_id == ship and 0 < d.day - start <= 35
    ]
    assert sorted((row.event_id, row.day) for row in predictions) == expected
    assert {row.prediction for row in predictions} == {900 - 35}


def test_materialized_holdout_and_training_days_match_plain_joins(days, events):
    holdout_df = validation.materialize_holdout_days(days, events)
    assert_same_rows(holdout_df, validation.select_holdout_days(days, events))
    train_df = validation.exclude_days(days, holdout_df)
    assert not is_shuffled(train_df)
    assert_same_rows(train_df, days.join(holdout_df, ["ship_id", "day"], "anti"))
