"""Multiple linear regression per group, entirely in the JVM.

Spark fits one regressor per group (`regr_slope`) or many regressors over a whole table (MLlib), but not many
regressors per group. This module aggregates each group to its count, means and covariances. Spark merges centred
moments across tasks, so large means cause no loss of precision. The resulting linear system is solved once per group.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows with values above this magnitude are excluded so that sums of squares cannot overflow.
_MAX_MAGNITUDE = 1e100
# A regressor is redundant if its residual variance is at most this fraction of its variance or mean square, respectively.
_DEPENDENT, _CONSTANT = 1e-12, 1e-26

# Each equation is an array: the coefficients of the intercept and the {k} slopes, then the right-hand side. The first
# holds the means and the rest hold the covariances. Gauss-Jordan elimination zeroes out redundant equations.
_ELIMINATION_SQL = """
aggregate(sequence(1, {k}), given, (eqs, i) -> if(
    eqs[i][i] <= {dependent} * given[i][i] + {constant} * (1 + given[0][i] * given[0][i])
        OR size(filter(eqs, (eq, at) -> at < i AND eq[at] <> 0)) >= {n_rows},
    transform(eqs, (eq, at) -> if(at = i, array_repeat(0D, {k} + 2), eq)),
    transform(eqs, (eq, at) -> zip_with(eq, eqs[i], (own, lead) ->
        if(at = i, lead / eqs[i][i], own - eq[i] * (lead / eqs[i][i]))))))
"""

# The minimum-norm solution lies in the span of the remaining equations. Apply Gram-Schmidt, then sum the components.
_MIN_NORM_SQL = """
aggregate(
    filter({eliminated}, (eq, at) -> eq[at] <> 0),
    CAST(array() AS array<array<double>>),
    (basis, eq) -> concat(basis, array(aggregate(basis, eq, (v, q) -> zip_with(v, q, (a, b) -> a - b * {vq} / {qq})))),
    basis -> aggregate(basis, array_repeat(0D, {k} + 1), (v, q) ->
        transform(v, (a, at) -> a + q[at] * q[{k} + 1] / {qq})))
"""


class RegressionSpec(NamedTuple):
    """A linear regression of `response` on `regressors` with an intercept, requiring at least `min_rows` rows."""

    response: Column
    regressors: Sequence[Column]
    min_rows: int = 1

    def fitted_value(self, coefficients: Column) -> Column:
        """Apply the fitted coefficients to one row."""
        return sum(
            (
                coefficients[i] * regressor
                for i, regressor in enumerate(self.regressors, 1)
            ),
            coefficients[0],
        )


def with_fits(
    rows: DataFrame,
    key: str,
    row_id: str,
    where: Column,
    laws: Mapping[str, RegressionSpec],
) -> DataFrame:
    """Fit each regression in `laws` per key on the rows matching `where`, and add its coefficients (see `solve`).

    Rows with missing values are excluded from the fit. The moments are window aggregates, so input already partitioned
    by the key is neither shuffled nor rescanned. The system is solved only on each group's row with the lowest `row_id`.
    """
    window = Window.partitionBy(key)
    input_cols = {}
    moments = {}
    solutions = {}
    for name, (response, regressors, min_rows) in laws.items():
        values = {
            f"_{name}_{i}": value for i, value in enumerate([*regressors, response])
        }
        is_valid = where & (sum(map(F.abs, values.values())) < _MAX_MAGNITUDE)
        input_cols |= {
            column: F.when(is_valid, value) for column, value in values.items()
        }
        moments[name] = co_moments(list(values), window)
        coefficients = F.when(
            F.col("_is_first"), solve(name, len(regressors), min_rows)
        )
        solutions[name] = F.first(coefficients, ignorenulls=True).over(window)
    moments["_is_first"] = F.col(row_id).eqNullSafe(F.min(row_id).over(window))
    return (
        rows.withColumns(input_cols)
        .withColumns(moments)
        .withColumns(solutions)
        .drop("_is_first", *input_cols)
    )


def co_moments(columns: Sequence[str], window: WindowSpec | None = None) -> Column:
    """Aggregate `columns` (the regressors, then the response) into one array of count, means and covariances.

    In each row, the columns must be either all null or all non-null.
    """
    covariances = [
        F.covar_pop(columns[a], columns[b])
        for a, b in _covariance_index_pairs(len(columns) - 1)
    ]
    aggregates = [F.count(columns[-1]), *map(F.avg, columns), *covariances]
    return F.array(*[agg if window is None else agg.over(window) for agg in aggregates])


def solve(moments: str, n_regressors: int, min_rows: int = 1) -> Column:
    """Return the intercept and slopes as an array from a `co_moments` column, or null with fewer than `min_rows` rows.

    If the solution is not unique, as with a constant regressor, return the minimum-norm solution.
    """
    k, indices = n_regressors, range(n_regressors + 1)
    covariances = {
        pair: f"{moments}[{i}]"
        for i, pair in enumerate(_covariance_index_pairs(k), k + 2)
    }
    equations = [["1D", *(f"{moments}[{1 + i}]" for i in indices)]]
    equations += [
        ["0D", *(covariances[min(a, b), max(a, b)] for b in indices)] for a in range(k)
    ]
    matrix_sql = ", ".join(f"array({', '.join(equation)})" for equation in equations)
    dot_products = {
        f"{name}q": f"({' + '.join(f'{name}[{i}] * q[{i}]' for i in indices)})"
        for name in "vq"
    }
    elimination_sql = _ELIMINATION_SQL.format(
        k=k, n_rows=f"{moments}[0]", dependent=_DEPENDENT, constant=_CONSTANT
    )
    solution_sql = _MIN_NORM_SQL.format(k=k, eliminated=elimination_sql, **dot_products)
    return F.expr(
        f"if({moments}[0] >= {min_rows}, transform(array(array({matrix_sql})), given -> {solution_sql})[0], NULL)"
    )


def _covariance_index_pairs(n_regressors: int) -> list[tuple[int, int]]:
    """Return the column index pairs of the covariances needed for a fit, excluding the variance of the response."""
    return list(combinations_with_replacement(range(n_regressors + 1), 2))[:-1]
