"""Physics-based baseline (backbone) of the fuel model: log fuel is linear in the log of the Admiralty term."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.statistics import error_metrics, varies
from keelson.model.stages import (
    ValidationAwareEstimator,
    PersistableStage,
    declare_param,
)
from keelson.operators.joins import attach_summary
from keelson.operators.quantiles import exact_median
from keelson.scratch import materialize

ANCHOR, TARGET = "log_v3d23", "log_target"


@dataclass(frozen=True)
class Backbone:
    """Fleet-wide linear regression. Coefficients and predictions are null with fewer than two distinct anchor values."""

    n_rows: int
    intercept: float | None
    slope: float | None
    anchor_median: float | None
    target_mean: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Backbone":
        """Fit an unweighted least-squares regression to the output of `training_rows`."""
        fit_stats = train_df.agg(
            F.count("*").alias("n_rows"),
            F.when(varies(ANCHOR), F.regr_intercept(TARGET, ANCHOR)).alias("intercept"),
            F.when(varies(ANCHOR), F.regr_slope(TARGET, ANCHOR)).alias("slope"),
            F.avg(TARGET).alias("target_mean"),
        ).first()
        median_row = exact_median(
            train_df, [], ANCHOR, "anchor_median", at_most=fit_stats.n_rows
        ).first()
        return cls(**fit_stats.asDict(), **median_row.asDict())

    def flattened(self) -> "Backbone":
        """Return a constant baseline at the target mean, leaving later stages to learn the physics."""
        return replace(self, intercept=self.target_mean, slope=0.0)

    def log_estimate(self) -> Column:
        """Return the log-scale prediction, imputing null anchors with the median."""
        return _double_literal(self.intercept) + _double_literal(
            self.slope
        ) * F.coalesce(ANCHOR, _double_literal(self.anchor_median))

    def predict(self, df: DataFrame, output_col: str = "predicted_foc") -> DataFrame:
        """Add the predicted `foc_eq24` as `output_col`."""
        return df.withColumn(output_col, F.exp(self.log_estimate()))

    def describe(self, train_df: DataFrame) -> DataFrame:
        """Return a single row with the fitted parameters and the error metrics on `train_df`."""
        parameters = [
            _double_literal(getattr(self, name)).alias(name)
            for name in ("intercept", "slope", "anchor_median")
        ]
        metrics = error_metrics(F.exp(self.log_estimate()), F.col("foc_eq24"))
        return train_df.agg(F.count("*").alias("n_rows"), *parameters, *metrics)


class BackboneRegressor(ValidationAwareEstimator, Estimator):
    """First pipeline stage. Fits the backbone, falling back to a constant baseline if the slope is undefined."""

    isLevel = declare_param(
        "isLevel", "whether to leave all of the physics to the later stages"
    )

    def _fit(self, dataset: DataFrame) -> "BackboneModel":
        backbone = Backbone.fit(
            dataset.filter(~self.is_held_out()).withColumn(
                TARGET, F.col(self.getLabelCol())
            )
        )
        if self.getOrDefault(self.isLevel) or backbone.slope is None:
            backbone = backbone.flattened()
        return self._copyValues(BackboneModel(line=asdict(backbone)))


class BackboneModel(PersistableStage, Model):
    """Adds the backbone's log-scale prediction as `offsetCol`."""

    line = declare_param("line", "the fields of the fitted backbone")

    @property
    def backbone(self) -> Backbone:
        """The fitted linear baseline."""
        return Backbone(**self.getOrDefault(self.line))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOrDefault(self.offsetCol), self.backbone.log_estimate()
        )


def fit_leave_one_ship_out(train_df: DataFrame) -> DataFrame:
    """Fit every leave-one-ship-out regression in one pass by subtracting each ship's sums from the fleet totals."""
    means = train_df.agg(F.avg(ANCHOR).alias("x"), F.avg(TARGET).alias("y")).first()
    x = F.col(ANCHOR) - _double_literal(means.x)
    y = F.col(TARGET) - _double_literal(means.y)
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    ship_stats_df = train_df.groupBy("ship_id").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()],
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )
    ship_stats_df = materialize(ship_stats_df)
    fleet_stats_df = ship_stats_df.agg(
        *[F.sum(name).alias(f"fleet_{name}") for name in terms]
    )
    n, sum_x, sum_y, sum_xx, sum_xy = (
        F.col(f"fleet_{name}") - F.col(name) for name in terms
    )
    mean_x = F.try_divide(sum_x, n)
    mean_y = F.try_divide(sum_y, n)
    has_variance = _first_excluding_own_ship(
        ship_stats_df, "low", F.asc("low")
    ) < _first_excluding_own_ship(ship_stats_df, "high", F.desc("high"))
    slope = F.when(
        has_variance, F.try_divide(sum_xy - sum_x * mean_y, sum_xx - sum_x * mean_x)
    )
    intercept = (
        mean_y
        + _double_literal(means.y)
        - F.col("slope") * (mean_x + _double_literal(means.x))
    )
    fits_df = attach_summary(ship_stats_df, fleet_stats_df).withColumn("slope", slope)
    return fits_df.select(
        "ship_id", n.alias("n_train"), intercept.alias("intercept"), "slope"
    )


def evaluate_leave_one_ship_out(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute each ship's test error using the regression fitted on all other ships."""
    prediction = F.exp(F.col("intercept") + F.col("slope") * F.col(ANCHOR))
    return (
        test_df.join(fit_leave_one_ship_out(train_df), "ship_id")
        .groupBy("ship_id", "n_train", "intercept", "slope")
        .agg(
            F.count("*").alias("n_test"), *error_metrics(prediction, F.col("foc_eq24"))
        )
        .select(
            "ship_id", "n_train", "n_test", "intercept", "slope", "mape_pct", "rmse"
        )
    )


def _first_excluding_own_ship(
    ship_stats_df: DataFrame, column: str, order_by: Column
) -> Column:
    """Return the first value of `column` in sort order, excluding the current row's ship."""
    top_rows = ship_stats_df.orderBy(order_by).select("ship_id", column).take(2)
    return F.coalesce(
        *[F.when(F.col("ship_id") != ship_id, value) for ship_id, value in top_rows],
        _double_literal(None),
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
