"""Jointly estimate the chain-wide effects of external factors, with store fixed effects."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.functions.numbers import cents_to_amount, round_cents
from tillbook.operators.factors import (
    REPORTED_FACTORS,
    has_markdown,
    join_weeks_to_features,
)
from tillbook.operators.weeks import STORE_WEEK
from tillbook.session import create_small_df

TERMS = (*REPORTED_FACTORS, "holiday", "markdown")

# Relative tolerances below which a term is considered constant or collinear up to rounding error.
_MIN_VARIATION = 1e-22
_COLLINEARITY_TOLERANCE = 1e-11


def fit_factor_effects(weeks_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log sales on ``TERMS``, with one intercept per store.

    Each ``coefficient`` approximates the relative change in sales per unit of its ``term``. All are
    null if the terms are not identifiable. Centring on each store's means removes the intercepts,
    so a single pass reduces any number of stores to a 5x5 system.
    """
    regressors_df = features_df.filter(known(*REPORTED_FACTORS)).select(
        *STORE_WEEK,
        *REPORTED_FACTORS,
        F.col("is_holiday").eqNullSafe(True).cast("double").alias("holiday"),
        has_markdown().cast("double").alias("markdown"),
    )
    cents = F.col("cents")
    positive_sales_df = weeks_df.withColumn("cents", round_cents(cents)).filter(
        cents > 0
    )
    joined_df = join_weeks_to_features(positive_sales_df, regressors_df).withColumn(
        "log_sales", F.log(cents_to_amount(cents))
    )
    pair_count, cross_products, squared_mean_sums = _centred_products(
        joined_df, [*TERMS, "log_sales"]
    )
    coefficients = _solve_normal_equations(
        cross_products[:-1, :-1], cross_products[:-1, -1], squared_mean_sums[:-1]
    )
    rows = [
        (term, value, pair_count)
        for term, value in zip(TERMS, coefficients, strict=True)
    ]
    return create_small_df(
        weeks_df.sparkSession,
        rows,
        "term string, coefficient double, pair_count bigint",
    )


def _centred_products(
    df: DataFrame, columns: list[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, within-store cross products, and per-column sums of squared means."""
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count = F.count("*")
    store_stats_df = df.groupBy("store").agg(
        row_count.alias("rows"),
        *[
            (row_count * F.covar_pop(columns[i], columns[j])).alias(f"product_{i}_{j}")
            for i, j in index_pairs
        ],
        *[
            (row_count * F.avg(name) * F.avg(name)).alias(f"size_{name}")
            for name in columns
        ],
    )
    sums = store_stats_df.agg(
        *[F.sum(c).alias(c) for c in store_stats_df.columns[1:]]
    ).first()
    cross_products = np.zeros((len(columns), len(columns)))
    for i, j in index_pairs:
        cross_products[i, j] = cross_products[j, i] = sums[f"product_{i}_{j}"] or 0.0
    return (
        sums["rows"] or 0,
        cross_products,
        np.array([sums[f"size_{name}"] or 0.0 for name in columns]),
    )


def _solve_normal_equations(
    gram: np.ndarray, target: np.ndarray, squared_mean_sums: np.ndarray
) -> list[float | None]:
    """Solve the normal equations, returning None for every term if there is no unique solution."""
    variation = np.diag(gram)
    if (
        np.isfinite(gram).all()
        and (variation > _MIN_VARIATION * squared_mean_sums).all()
    ):
        scale = np.sqrt(variation)
        correlation = gram / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlation)[0] > _COLLINEARITY_TOLERANCE:
            return (np.linalg.solve(correlation, target / scale) / scale).tolist()
    return [None] * len(target)
