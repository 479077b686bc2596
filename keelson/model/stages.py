"""Base classes and helpers for the stages of the fuel model's Spark ML pipeline."""

from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol, HasValidationIndicatorCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column
from pyspark.sql import functions as F


def declare_param(name: str, doc: str) -> Param:
    """Declare a class-level `Param` for a pipeline stage."""
    return Param(Params._dummy(), name, doc)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all settings and fitted values as params, so that Spark can save and load them."""

    offsetCol = declare_param(
        "offsetCol", "the column with the estimate that the trees correct"
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)


class ValidationAwareEstimator(
    PersistableStage, HasLabelCol, HasValidationIndicatorCol
):
    """A stage that excludes the rows flagged by `validationIndicatorCol` from training."""

    def is_held_out(self) -> Column:
        """Return a boolean column that is true for rows held out for validation."""
        indicator_col = (
            self.isSet(self.validationIndicatorCol) and self.getValidationIndicatorCol()
        )
        return F.col(indicator_col) if indicator_col else F.lit(False)

    def residual(self) -> Column:
        """Return the label minus the offset."""
        # Casting to single precision drops the offset's last digits, which depend on the summation order during its fit.
        return (
            (F.col(self.getLabelCol()) - F.col(self.getOrDefault(self.offsetCol)))
            .cast("float")
            .cast("double")
        )
