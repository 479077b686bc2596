"""Pipeline stage that encodes daily features as tree inputs, which must not contain nulls.

Each numeric feature is encoded twice, with nulls replaced by a low sentinel and by a high one, so a split can send
nulls to either branch or isolate them. Categorical features are index-encoded from the training data, and trees can
split them into any two subsets. Cardinality is capped, so ships are also target-encoded by their median residual from
the backbone. These ship effects are stored in a table joined on `ship_id`, which scales to any fleet size.
"""

import posixpath

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.statistics import array_median
from keelson.model.stages import (
    ValidationAwareEstimator,
    PersistableStage,
    declare_param,
)
from keelson.operators.joins import broadcast_if_small, salted_join
from keelson.operators.top import top_n_per_key
from keelson.scratch import materialize

# Number of most frequent values, including null, that get their own code per feature. The rest share the next code.
MAX_LABELS = 63

_MISSING, _LARGEST = 1e300, 1e299
_SHIP_EFFECTS = "ship_effects"
_SHIP_EFFECT_SCHEMA = "ship_id string, _ship_effect double"


class FeatureEncoder(ValidationAwareEstimator, Estimator, HasInputCols, HasOutputCol):
    """Learns the labels of the string columns in `inputCols` and each ship's effect (its median residual)."""

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        train_df = dataset.filter(~self.is_held_out())
        top_values = _collect_frequent_values(
            train_df,
            [
                name
                for name, dtype in train_df[self.getInputCols()].dtypes
                if dtype == "string"
            ],
        )
        model = FeatureEncoderModel(
            labels={name: values[:MAX_LABELS] for name, values in top_values.items()},
            codeCounts={name: len(values) for name, values in top_values.items()},
        )
        # Residuals are mostly unique, so collecting them per ship is cheaper than counting each value as `median` does.
        residuals_df = train_df.groupBy("ship_id").agg(
            F.collect_list(self.residual().cast("float")).alias("residuals")
        )
        median_residual = array_median(F.col("residuals").cast("array<double>"))
        effects_df = materialize(
            residuals_df.select("ship_id", median_residual.alias("_ship_effect"))
        )
        model.ship_effects = broadcast_if_small(effects_df)
        return self._copyValues(model)


class FeatureEncoderModel(PersistableStage, Model, HasInputCols, HasOutputCol):
    """Adds `outputCol`, an array whose metadata identifies the categorical inputs. Unseen ships get a zero effect."""

    labels = declare_param(
        "labels",
        "for each category, the values that have a code of their own, most frequent first",
    )
    codeCounts = declare_param(
        "codeCounts", "for each category, how many of its codes occurred in training"
    )
    rowIdCol = declare_param(
        "rowIdCol",
        "for rows that no calendar bounds, a column by which to spread a hot ship",
    )

    ship_effects: DataFrame

    @property
    def input_features(self) -> list[int]:
        """The index of the source feature for each tree input."""
        return [
            feature_idx
            for feature_idx, name in enumerate(self.getInputCols())
            for _ in self._inputs(name)
        ]

    def write(self) -> DefaultParamsWriter:
        """Return a writer that also saves the ship effects table."""
        return _EncoderWriter(self)

    @classmethod
    def load(cls, path: str) -> "FeatureEncoderModel":
        """Load a saved encoder and its ship effects table."""
        reader = cls.read()
        model = reader.load(path)
        effects_reader = reader.sparkSession.read.schema(_SHIP_EFFECT_SCHEMA)
        model.ship_effects = broadcast_if_small(
            effects_reader.parquet(posixpath.join(path, _SHIP_EFFECTS))
        )
        return model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.isSet(self.rowIdCol):
            joined_df = salted_join(
                dataset,
                self.ship_effects,
                ["ship_id"],
                self.getOrDefault(self.rowIdCol),
                "left",
            )
        else:
            joined_df = dataset.join(self.ship_effects, "ship_id", "left")
        encoded_cols, cardinalities = zip(
            *[encoded for name in self.getInputCols() for encoded in self._inputs(name)]
        )
        nominal = [
            {"idx": idx, "num_vals": max(count, 2)}
            for idx, count in enumerate(cardinalities)
            if count
        ]
        metadata = {
            "ml_attr": {
                "num_attrs": len(encoded_cols),
                "attrs": {"nominal": nominal} if nominal else {},
            }
        }
        inputs = (
            F.array(*encoded_cols)
            .cast("array<double>")
            .alias(self.getOutputCol(), metadata=metadata)
        )
        return joined_df.select("*", inputs).drop("_ship_effect")

    def _inputs(self, feature: str) -> list[tuple[Column, int | None]]:
        """Return a feature's encoded inputs as (column, cardinality) pairs. Cardinality is None for numeric inputs."""
        labels = self.getOrDefault(self.labels).get(feature)
        if labels is None:
            clamped_sql = (
                f"least(greatest(CAST(`{feature}` AS double), {-_LARGEST}), {_LARGEST})"
            )
            return [
                (F.expr(f"if(`{feature}` IS NULL, {sentinel}, {clamped_sql})"), None)
                for sentinel in (-_MISSING, _MISSING)
            ]
        position = F.array_position(F.lit(labels).cast("array<string>"), F.col(feature))
        code = F.coalesce(
            F.pmod(position - 1, F.lit(len(labels) + 1)),
            F.lit([*labels, None].index(None)),
        )
        effect_inputs = (
            [(F.zeroifnull("_ship_effect"), None)] if feature == "ship_id" else []
        )
        return [(code, self.getOrDefault(self.codeCounts)[feature]), *effect_inputs]


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.ship_effects.write.parquet(posixpath.join(path, _SHIP_EFFECTS))


def _collect_frequent_values(
    df: DataFrame, categorical_cols: list[str]
) -> dict[str, list[str | None]]:
    """Return each column's top `MAX_LABELS + 1` values, most frequent first. The extra value detects truncation."""
    top_values = {name: [] for name in categorical_cols}
    if categorical_cols:
        combinations_df = df.groupBy(*categorical_cols).agg(F.count("*").alias("_days"))
        unpivoted_df = combinations_df.unpivot(
            "_days", categorical_cols, "category", "value"
        )
        counts_df = unpivoted_df.groupBy("category", "value").agg(
            F.sum("_days").alias("count")
        )
        top_counts = top_n_per_key(
            counts_df, ["category"], [F.desc("count"), "value"], MAX_LABELS + 1
        ).toArrow()
        for row in top_counts.sort_by(
            [("count", "descending"), ("value", "ascending")]
        ).to_pylist():
            top_values[row["category"]].append(row["value"])
    return top_values
