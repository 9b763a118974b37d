"""Ridge regression on named sparse terms, solved exactly with a single pass over the data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.settings import LOCAL_MATRIX_CELLS
from cinelake.sources.scratch import materialize_and_count, temporary_scratch

INTERCEPT = "intercept"

# The solver has converged once the relative residual is within double-precision rounding error.
_TOLERANCE = 1e-17

MatVec = Callable[[np.ndarray], np.ndarray]


class Coefficient(NamedTuple):
    """A term's coefficient and the number of rows in which the term is non-zero."""

    term: str
    value: float
    n_rows: int


def term(name: Column | str, value: Column | float = 1.0) -> Column:
    """Build a (name, value) struct for a row's array of terms."""
    return F.struct(
        F.lit(name).alias("name"), F.lit(value).cast("double").alias("value")
    )


def fit(
    df: DataFrame, terms: Column, target: Column, penalty: float
) -> list[Coefficient]:
    """Minimise the squared residuals plus `penalty` times the squared coefficients.

    Adds an unpenalised intercept and treats null terms as zero. The normal equations are aggregated
    in Spark and solved by conjugate gradient. Their non-zero cells are collected to the driver if
    there are few enough. Otherwise each iteration runs a distributed matrix-vector product, so any
    number of terms is supported.
    """
    nonzero_terms = F.filter(
        F.array_append(terms, term(INTERCEPT)), lambda x: x["value"] != 0
    )
    with temporary_scratch():
        cells, n_cells = materialize_and_count(
            df.select(nonzero_terms.alias("terms"), target.alias("target"))
            .withColumn("a", F.explode("terms"))
            .withColumn("b", F.explode("terms"))
            .groupBy(F.col("a.name").alias("row"), F.col("b.name").alias("column"))
            .agg(
                F.expr("sum(a.value * b.value) AS product"),
                F.expr("sum(a.value * target) AS moment"),
                F.count("*").alias("n_rows"),
            )
        )
        if not n_cells:
            return []
        diagonal = cells.filter("row = column").toArrow().sort_by("row")
        names = diagonal["row"].combine_chunks()
        penalties = np.where(pc.equal(names, INTERCEPT), 0.0, penalty)
        fits_on_driver = n_cells <= LOCAL_MATRIX_CELLS.get(df.sparkSession)
        matvec = (_build_local_matvec if fits_on_driver else _build_distributed_matvec)(
            cells, names
        )
        solution = _solve_conjugate_gradient(
            lambda vector: matvec(vector) + penalties * vector,
            diagonal["moment"].to_numpy(),
            diagonal["product"].to_numpy() + penalties,
        )
    coefficient_rows = zip(
        names.to_pylist(), solution.tolist(), diagonal["n_rows"].to_pylist()
    )
    return [Coefficient(*row) for row in coefficient_rows]


def predict(model: list[Coefficient], terms: Column) -> Column:
    """Return the prediction for each row. Unknown terms are ignored; an empty model returns null."""
    weights = {coef.term: coef.value for coef in model}
    intercept = F.lit(weights.get(INTERCEPT)).cast("double")
    if not model:
        return intercept
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))

    def add_weighted_term(acc: Column, x: Column) -> Column:
        return acc + F.zeroifnull(F.try_element_at(weight_map, x["name"]) * x["value"])

    return F.aggregate(terms, intercept, add_weighted_term)


def _build_local_matvec(cells: DataFrame, names: pa.Array) -> MatVec:
    local_cells = cells.select("row", "column", "product").toArrow()
    row_idx, col_idx = (
        pc.index_in(local_cells[axis], names).to_numpy() for axis in ("row", "column")
    )
    values = local_cells["product"].to_numpy()
    return lambda vector: np.bincount(row_idx, values * vector[col_idx])


def _build_distributed_matvec(cells: DataFrame, names: pa.Array) -> MatVec:
    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_df = cells.sparkSession.createDataFrame(
            pa.table({"column": names, "factor": vector})
        )
        row_sums = (
            cells.join(vector_df, "column")
            .groupBy("row")
            .agg(F.expr("sum(product * factor)"))
        )
        return row_sums.toArrow().sort_by("row")[1].to_numpy()

    return matvec


def _solve_conjugate_gradient(
    matvec: MatVec, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with a Jacobi preconditioner (Hestenes and Stiefel)."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    error = residual @ direction
    convergence_threshold = _TOLERANCE**2 * error
    while error > convergence_threshold:
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        solution += step_size * direction
        residual -= step_size * matvec_result
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
