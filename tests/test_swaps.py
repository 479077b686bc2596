"""Test that scoring all feature swaps in one tree traversal matches scoring each swap separately."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.model.fuel_model import Boosting, FuelModel
from tests.support import assert_same_rows
from tests.test_boosting import FEATURES, as_table, make_synthetic_days


def test_predict_with_swaps_exactly_matches_individual_predictions(spark):
    features = [*FEATURES, "log_v3d23"]
    days = make_synthetic_days(600)
    days["log_target"] += 0.1 * (days["ship_id"] == "A")
    replacements = (
        make_synthetic_days(600, seed=1)[features]
        .replace({"ship_id": {"C": "unseen"}})
        .add_prefix("other_")
    )
    df = as_table(spark, days.join(replacements))
    df = df.withColumn(
        "other", F.struct(*[F.col(f"other_{name}").alias(name) for name in features])
    )
    model = FuelModel.fit(df, features=features, boosting=Boosting(4, 3, 4))
    baseline_df = model.predict(df, "intact")
    swapped_dfs = [
        baseline_df.withColumns({name: F.col("other")[name], "place": F.lit(i)})
        for i, name in enumerate(features)
    ]
    actual_df = model.predict_with_swaps(df, "other", "day")
    expected_df = model.predict(reduce(DataFrame.unionByName, swapped_dfs), "swapped")
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns), tolerance=0)
