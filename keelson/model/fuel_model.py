"""The fuel model as a Spark ML pipeline: a physics-based backbone multiplied by a boosted-tree correction."""

import hashlib
import json
import platform
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import __version__
from keelson.cleaning.reports import DAY_KEY
from keelson.functions.statistics import clamp
from keelson.model.backbone import ANCHOR, TARGET, Backbone, BackboneRegressor
from keelson.model.boosting import MedianBooster, MedianBoosterModel
from keelson.model.encoding import MAX_LABELS, FeatureEncoder, FeatureEncoderModel
from keelson.model.swaps import predict_with_feature_swaps
from keelson.model.training import FEATURES, SEED
from keelson.sources.files import Folder

# Fraction of a leaf's median log-fuel residual corrected per round, and the minimum number of days per leaf.
LEARNING_RATE = 0.05
MIN_LEAF_DAYS = 40

# Output columns of the three pipeline stages.
BACKBONE_LOG = "backbone_log"
INPUTS = "tree_inputs"
MODEL_LOG = "model_log"

# Bound on log predictions so that `exp` cannot overflow a double.
_MAX_LOG = 700.0

_PIPELINE, _DESCRIPTION = "pipeline", "model.json"


@dataclass(frozen=True)
class Boosting:
    """Boosting rounds, tree depth and trees per batch. `model.tuning` finds the best number of rounds for a fleet."""

    rounds: int = 120
    depth: int = 5
    trees_at_once: int = 10


def build_fuel_pipeline(
    features: Sequence[str] = FEATURES,
    use_backbone: bool = True,
    boosting: Boosting = Boosting(),
    tuning_days: str | None = None,
) -> Pipeline:
    """Build the pipeline to fit on `training_rows` output. It works with Spark's evaluators and validators.

    `tuning_days` names a boolean column marking validation rows. Every stage excludes them from training; they only
    determine how many boosting rounds are kept.
    """
    shared_params = {
        "labelCol": TARGET,
        "offsetCol": BACKBONE_LOG,
        "validationIndicatorCol": tuning_days,
    }
    booster = MedianBooster(
        featuresCol=INPUTS,
        weightCol="sample_weight",
        predictionCol=MODEL_LOG,
        keyCols=list(DAY_KEY),
        maxIter=boosting.rounds,
        maxDepth=boosting.depth,
        treesAtOnce=boosting.trees_at_once,
        stepSize=LEARNING_RATE,
        minInstancesPerNode=MIN_LEAF_DAYS,
        maxBins=MAX_LABELS + 1,
        seed=SEED,
        **shared_params,
    )
    encoder = FeatureEncoder(
        inputCols=list(features), outputCol=INPUTS, **shared_params
    )
    return Pipeline(
        stages=[
            BackboneRegressor(isLevel=not use_backbone, **shared_params),
            encoder,
            booster,
        ]
    )


@dataclass(frozen=True)
class FuelModel:
    """A fitted pipeline from `build_fuel_pipeline`. Predicts null if the training set was empty."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame, **pipeline_kwargs) -> "FuelModel":
        """Fit a pipeline from `build_fuel_pipeline`. `train_df` is scanned several times, so materialize it first."""
        return cls(build_fuel_pipeline(**pipeline_kwargs).fit(train_df))

    @property
    def backbone(self) -> Backbone:
        """The linear baseline that the trees correct."""
        return self.pipeline.stages[0].backbone

    @property
    def encoder(self) -> FeatureEncoderModel:
        """The fitted encoder stage, which holds the category labels."""
        return self.pipeline.stages[1]

    @property
    def booster(self) -> MedianBoosterModel:
        """The fitted boosting stage, which holds the trees."""
        return self.pipeline.stages[2]

    @property
    def features(self) -> list[str]:
        """The feature columns used by the trees."""
        return self.encoder.getInputCols()

    @property
    def boosting(self) -> Boosting:
        """The boosting config, with `rounds` set to the number of retained trees."""
        return Boosting(
            len(self.booster.trees),
            *map(self.booster.getOrDefault, ("maxDepth", "treesAtOnce")),
        )

    @property
    def version(self) -> str:
        """A hash of the fitted parameters, so retraining on the same data gives the same version."""
        coefficients = [
            round(value or 0.0, 6)
            for value in (self.backbone.intercept, self.backbone.slope)
        ]
        model_json = json.dumps(
            [
                coefficients,
                self.features,
                self.encoder.getOrDefault("labels"),
                self.booster.trees,
            ]
        )
        return hashlib.sha256(model_json.encode()).hexdigest()[:12]

    def predict(
        self,
        df: DataFrame,
        output_col: str = "predicted_foc",
        row_id: str | None = None,
    ) -> DataFrame:
        """Add the predicted `foc_eq24`, which is finite and positive for any feature values.

        Daily data has a bounded row count per ship. Otherwise, pass `row_id` to salt the join on hot or null ship IDs.
        """
        scored_df = self.pipeline.transform(
            df, {self.encoder.rowIdCol: row_id} if row_id else None
        )
        return scored_df.withColumn(
            output_col, _estimate_from_log(F.col(MODEL_LOG))
        ).drop(BACKBONE_LOG, INPUTS, MODEL_LOG)

    def predict_with_swaps(
        self, df: DataFrame, replacement_col: str, *passthrough_cols: str
    ) -> DataFrame:
        """For each row and feature index (`place`), predict before (`intact`) and after (`swapped`) replacing it.

        `replacement_col` is a struct of replacement values. `passthrough_cols` are retained and must not be features.
        """
        encode = PipelineModel(self.pipeline.stages[:2]).transform
        original_df = encode(df).withColumnsRenamed(
            {BACKBONE_LOG: "_own_log", INPUTS: "_own_inputs"}
        )
        paired_df = encode(
            original_df.withColumns(
                {name: F.col(replacement_col)[name] for name in self.features}
            )
        )
        trees = self.booster.trees
        initial_value = self.booster.getOrDefault("start")
        corrections = predict_with_feature_swaps(
            F.col("_own_inputs"),
            F.col(INPUTS),
            self.encoder.input_features,
            trees,
            initial_value,
        )
        scored_df = paired_df.withColumn("_sums", corrections).select(
            "*",
            _estimate_from_log(F.col("_own_log") + F.element_at("_sums", -1)).alias(
                "intact"
            ),
        )
        swaps_df = scored_df.select(
            "*",
            F.posexplode(F.slice("_sums", 1, len(self.features))).alias(
                "place", "_sum"
            ),
        )
        is_anchor_swap = F.col("place").isin(
            [idx for idx, name in enumerate(self.features) if name == ANCHOR]
        )
        offset = F.when(is_anchor_swap, F.col(BACKBONE_LOG)).otherwise(
            F.col("_own_log")
        )
        return swaps_df.select(
            *passthrough_cols,
            "place",
            "intact",
            _estimate_from_log(offset + F.col("_sum")).alias("swapped"),
        )

    def save(self, path: str) -> None:
        """Save the pipeline to a new directory, along with model metadata and software versions."""
        if self.backbone.n_rows == 0:
            raise ValueError("no day is good enough to train the fuel model")
        spark = self.encoder.ship_effects.sparkSession
        software_versions = {
            "keelson": __version__,
            "python": platform.python_version(),
            "spark": spark.version,
            "numpy": np.__version__,
        }
        metadata = {
            "version": self.version,
            "n_rounds": self.boosting.rounds,
            "categories": self.encoder.getOrDefault("labels"),
            "software": software_versions,
        }
        folder = Folder(spark, path)
        self.pipeline.save(folder.path_of(_PIPELINE))
        folder.write_text(_DESCRIPTION, json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FuelModel":
        """Load a model written by `save`."""
        return cls(
            PipelineModel.read()
            .session(spark)
            .load(Folder(spark, path).path_of(_PIPELINE))
        )


def _estimate_from_log(log_estimate: Column) -> Column:
    return F.when(
        F.isnotnull(BACKBONE_LOG), F.exp(clamp(log_estimate, -_MAX_LOG, _MAX_LOG))
    )
