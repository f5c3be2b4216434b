"""Month and weekday factors fitted to actual charges.

A charge is modelled as its resource's level times a month factor times a weekday factor, such that fitted
and actual totals agree for every resource, month and weekday. That is the optimum of a Poisson regression
with one fixed effect per resource. Given the factors, each level has a closed form, which leaves nineteen
unknowns for Newton's method. Each step is one pass over the resources, aggregated into a 19 by 19 matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)

from spendloom.functions.columns import or_zero, all_not_null
from spendloom.functions.money import total_cents
from spendloom.operators.spending_plan import MONTHS, WEEKDAYS, CalendarFactors
from spendloom.scaling.scratch import checkpoint
from spendloom.scaling.workers import register_pickle_by_value
from spendloom.schema import CHARGE_KEY, RESOURCE_KEY

register_pickle_by_value(__name__)

_PERIODS = [("month", month) for month in MONTHS] + [
    ("weekday", weekday) for weekday in WEEKDAYS
]
_FACTOR_SLICES = (slice(0, 12), slice(12, 19))
# One row per cell, indexed by 7 * (month - 1) + weekday, with its month and weekday one-hot encoded.
_DESIGN_MATRIX = np.hstack(
    [np.repeat(np.eye(12), 7, axis=0), np.tile(np.eye(7), (12, 1))]
)
_MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class _FitStats:
    """Fit statistics for a set of factors: each period's ``actual`` total and ``surplus`` (actual minus fitted)."""

    actual: np.ndarray
    surplus: np.ndarray
    curvature: np.ndarray

    def relative_error(self) -> float:
        return float(np.linalg.norm(self.surplus / np.maximum(self.actual, 1)))

    def newton_step(self) -> np.ndarray:
        """Return the Newton step for the log factors. It is zero in directions not identifiable from the data."""
        scale = 1 / np.sqrt(np.maximum(self.actual, 1))
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.curvature * np.outer(scale, scale)
        )
        is_identifiable = eigenvalues > 1e-13 * max(1.0, eigenvalues.max())
        basis = eigenvectors[:, is_identifiable]
        step = scale * (
            basis @ (basis.T @ (scale * self.surplus) / eigenvalues[is_identifiable])
        )
        return step * min(1.0, _MAX_STEP_SIZE / max(np.abs(step).max(), _MAX_STEP_SIZE))


def fit_calendar_factors(
    costs: DataFrame,
    planned_factors: CalendarFactors,
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> DataFrame:
    """Return nineteen rows with the fitted and planned factor for each month and weekday.

    Month and weekday factors are each normalized to a mean of 1; a period without positive charges has no fitted factor.
    """
    # One row per resource, with at most 84 cells: twelve months times seven weekdays.
    resources = checkpoint(
        costs.filter(all_not_null(*CHARGE_KEY) & (col("cost") > 0))
        .groupBy(
            *RESOURCE_KEY, (7 * (F.month("date") - 1) + F.weekday("date")).alias("cell")
        )
        .agg(count("*").alias("rows"), total_cents().cast("double").alias("cents"))
        .groupBy(*RESOURCE_KEY)
        .agg(collect_list(struct("cell", "rows", "cents")).alias("cells"))
        .select("cells")
    )
    fitted_factors = _solve_factors(resources, tolerance, max_passes)
    period_exprs = {"month": floor(col("cell") / 7) + 1, "weekday": col("cell") % 7}
    periods = [
        struct(
            lit(kind).alias("kind"),
            lit(period).alias("period"),
            or_zero(F.sum(when(period_exprs[kind] == period, col("rows")))).alias(
                "record_count"
            ),
            lit(factor).cast("double").alias("fitted_factor"),
            lit(planned_factor).alias("planned_factor"),
        )
        for (kind, period), factor, planned_factor in zip(
            _PERIODS, fitted_factors, planned_factors.months + planned_factors.weekdays
        )
    ]
    return (
        resources.select(inline("cells"))
        .agg(array(*periods).alias("periods"))
        .select(inline("periods"))
    )


def _solve_factors(
    resources: DataFrame, tolerance: float, max_passes: int
) -> list[float | None]:
    """Run Newton's method on the log factors, halving any step that does not reduce the relative error."""
    log_factors = np.zeros(len(_PERIODS))
    fit = _evaluate_fit(resources, log_factors)
    step = fit.newton_step()
    for _ in range(max_passes):
        if np.abs(step).max() <= tolerance:
            return _normalize_to_unit_mean(np.exp(log_factors + step), fit.actual > 0)
        candidate_fit = _evaluate_fit(resources, log_factors + step)
        if candidate_fit.relative_error() < fit.relative_error():
            log_factors = log_factors + step
            fit = candidate_fit
            step = candidate_fit.newton_step()
        else:
            step = step / 2
    raise RuntimeError(
        f"The calendar factors did not settle within {max_passes} passes."
    )


def _normalize_to_unit_mean(
    factors: np.ndarray, observed: np.ndarray
) -> list[float | None]:
    return [
        (
            float(factor / factors[factor_slice][observed[factor_slice]].mean())
            if has_rows
            else None
        )
        for factor_slice in _FACTOR_SLICES
        for factor, has_rows in zip(factors[factor_slice], observed[factor_slice])
    ]


def _evaluate_fit(resources: DataFrame, log_factors: np.ndarray) -> _FitStats:
    num_periods = len(_PERIODS)
    terms = resources.mapInArrow(
        partial(_compute_batch_sums, np.exp(_DESIGN_MATRIX @ log_factors)),
        "position long, term double",
    )
    sums = np.zeros((num_periods + 2, num_periods))
    for position, total in terms.groupBy("position").sum("term").collect():
        sums.flat[position] = total
    return _FitStats(actual=sums[0], surplus=sums[1], curvature=sums[2:])


def _compute_batch_sums(
    cell_factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial sums for :class:`_FitStats` from each batch of resources."""
    for batch in batches:
        cells = batch["cells"].flatten()
        resource_indices = batch["cells"].value_parent_indices().to_numpy()
        row_counts, actual = np.zeros((2, batch.num_rows, len(_DESIGN_MATRIX)))
        row_counts[resource_indices, cells.field("cell").to_numpy()] = cells.field(
            "rows"
        ).to_numpy()
        actual[resource_indices, cells.field("cell").to_numpy()] = cells.field(
            "cents"
        ).to_numpy()

        weights = row_counts * cell_factors
        shares = weights / weights.sum(axis=1, keepdims=True)
        fitted = shares * actual.sum(axis=1, keepdims=True)
        hessian = (
            _DESIGN_MATRIX.T
            @ (np.diag(fitted.sum(axis=0)) - fitted.T @ shares)
            @ _DESIGN_MATRIX
        )
        sums = np.vstack(
            [
                actual.sum(axis=0) @ _DESIGN_MATRIX,
                (actual - fitted).sum(axis=0) @ _DESIGN_MATRIX,
                hessian,
            ]
        )
        yield pa.record_batch({"position": np.arange(sums.size), "term": sums.ravel()})
