"""Per-group Huber linear regression using iteratively reweighted least squares (IRLS).

The loss is ``r * r / 2`` for residuals up to 1 and ``|r| - 0.5`` beyond, so an outlier's influence
is bounded however large its residual is. Scale ``y`` to change the effective threshold.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.sizing import dispatch_by_group_size, join_lookup
from gaugeflow.sources.scratch import materialize

# A fit has converged once an iteration reduces the loss by less than this per point.
CONVERGENCE_TOLERANCE = 1e-10

LINE_FIT_COLUMNS = ["intercept", "slope", "loss"]


def fit_huber_lines(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    min_points: int = 2,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Fit a Huber regression line to each group with at least ``min_points`` rows.

    Returns the keys, ``points``, ``intercept``, ``slope`` and ``loss``. Small groups are fitted
    within a single task. Larger groups stay distributed, with one aggregation per iteration.
    ``x`` must not be constant within a group.
    """
    return dispatch_by_group_size(
        df.select(*keys, F.col(x).alias("_x"), F.col(y).alias("_y")),
        keys,
        small=lambda points_df: _fit_in_task(points_df, list(keys), min_points),
        large=lambda points_df: _fit_distributed(points_df, list(keys), min_points),
        sized_by=sized_by,
    )


def _solve_normal_equations(sum_w, sum_wx, sum_wxx, sum_wr, sum_wrx):
    """Solve the weighted normal equations for the intercept and slope updates.

    The sums may be scalars or Columns; ``w`` is the weight and ``r`` is the residual.
    """
    determinant = sum_w * sum_wxx - sum_wx * sum_wx
    intercept_delta = (sum_wxx * sum_wr - sum_wx * sum_wrx) / determinant
    return intercept_delta, (sum_w * sum_wrx - sum_wx * sum_wr) / determinant


def _fit_in_task(points_df: DataFrame, keys: list[str], min_points: int) -> DataFrame:
    @F.pandas_udf("intercept double, slope double, loss double")
    def fit_udf(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(_fit_huber_line, xs, ys)), columns=LINE_FIT_COLUMNS
        )

    sorted_points = F.sort_array(F.collect_list(F.struct("_x", "_y")))
    return (
        points_df.groupBy(*keys)
        .agg(F.count("*").alias("points"), sorted_points.alias("_points"))
        .where(F.col("points") >= min_points)
        .withColumn("_line", fit_udf("_points._x", "_points._y"))
        .select(*keys, "points", "_line.*")
    )


def _fit_huber_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    x_mean = x.mean()
    x = x - x_mean
    intercept = np.median(y)
    slope = 0.0
    prev_loss = np.inf
    while True:
        residual = y - intercept - slope * x
        influence = np.clip(residual, -1, 1)
        loss = influence @ (residual - influence / 2)
        if not prev_loss - loss > CONVERGENCE_TOLERANCE * len(x):
            return intercept - slope * x_mean, slope, loss
        weight = 1 / np.maximum(np.abs(residual), 1)
        deltas = _solve_normal_equations(
            weight.sum(), weight @ x, weight @ (x * x), influence.sum(), influence @ x
        )
        intercept = intercept + deltas[0]
        slope = slope + deltas[1]
        prev_loss = loss


def _fit_distributed(
    points_df: DataFrame, keys: list[str], min_points: int
) -> DataFrame:
    points_df = materialize(points_df)
    intercept = F.col("_level")
    slope = F.col("slope")
    is_active = F.col("_open")
    x = F.col("_x") - F.col("_centre")
    residual = F.col("_y") - intercept - slope * x
    weight = 1 / F.greatest(F.abs(residual), F.lit(1.0))
    influence = residual * weight
    loss = F.sum(influence * (residual - influence / 2))
    loss_reduction = F.nanvl(F.max("loss") - loss, F.lit(0.0))
    is_improving = loss_reduction > CONVERGENCE_TOLERANCE * F.col("points")
    deltas = _solve_normal_equations(
        *map(F.sum, (weight, weight * x, weight * x * x, influence, influence * x))
    )

    state_df = materialize(
        points_df.groupBy(*keys)
        .agg(
            F.count("*").alias("points"),
            F.avg("_x").alias("_centre"),
            F.percentile_approx("_y", 0.5, 100).alias("_level"),
        )
        .where(F.col("points") >= min_points)
        .withColumns({"slope": F.lit(0.0), "loss": F.lit(np.inf), "_open": F.lit(True)})
    )
    while not state_df.where(is_active).isEmpty():
        updated_df = (
            join_lookup(points_df, state_df.where(is_active), keys, "_x")
            .groupBy(*keys, "points", "_centre")
            .agg(
                (
                    F.max(intercept) + F.when(is_improving, deltas[0]).otherwise(0.0)
                ).alias("_level"),
                (F.max(slope) + F.when(is_improving, deltas[1]).otherwise(0.0)).alias(
                    "slope"
                ),
                loss.alias("loss"),
                is_improving.alias("_open"),
            )
        )
        state_df = materialize(state_df.where(~is_active).unionByName(updated_df))
    return state_df.withColumn(
        "intercept", intercept - slope * F.col("_centre")
    ).select(*keys, "points", *LINE_FIT_COLUMNS)
