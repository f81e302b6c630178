"""Seasonally adjusted sales levels, for comparing stores that were active in different weeks."""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.numbers import cents_to_rounded_amount
from tillbook.sources.scratch import materialize

_LAST_DAY_OF_YEAR = 366


def season_adjusted_levels(
    dated_weeks: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Compute each store's geometric mean weekly sales, both raw and adjusted for date effects.

    The log of each positive week total is modelled as a store effect plus a chain-wide date effect,
    fitted alternately. Each store's weeks are collected into one row, so computing its effect needs
    no shuffle. The only state between iterations is one value per date, so its size is bounded by
    the date range.
    """
    amount = F.col("amount")
    week = F.struct(
        F.year("real_date").alias("year"),
        F.dayofyear("real_date").alias("day"),
        F.log(amount).alias("y"),
    )
    stores = materialize(
        dated_weeks.withColumn("amount", cents_to_rounded_amount())
        .filter(amount > 0)
        .groupBy("store")
        .agg(F.collect_list(week).alias("weeks"), F.avg(F.log(amount)).alias("mean"))
    )
    store_effect = F.col("mean")
    for _ in range(num_iterations - 1):
        date_effects = (
            stores.withColumn("store_effect", store_effect)
            .select("store_effect", F.inline("weeks"))
            .groupBy("year", "day")
            .agg(F.avg(F.col("y") - F.col("store_effect")))
        )
        store_effect = F.col("mean") - _mean_date_effect(date_effects.collect())
    return stores.select(
        "store",
        F.size("weeks").cast("bigint").alias("week_count"),
        F.exp("mean").alias("raw_level"),
        F.exp(store_effect).alias("adjusted_level"),
    )


def _mean_date_effect(date_effects: list[Row]) -> Column:
    """Return the mean date effect across a store's ``weeks``."""
    effects_by_year = defaultdict(lambda: [None] * (_LAST_DAY_OF_YEAR + 1))
    for year, day, effect in date_effects:
        effects_by_year[year][day] = effect
    # Use arrays indexed by year and day, because Spark map lookups are linear scans.
    effect_arrays = [
        effects_by_year.get(year) for year in range(max(effects_by_year, default=0) + 1)
    ]
    effect_lookup = F.from_json(
        F.lit(json.dumps(effect_arrays)), "array<array<double>>"
    )
    total = F.aggregate(
        "weeks", F.lit(0.0), lambda acc, w: acc + effect_lookup[w.year][w.day]
    )
    return total / F.size("weeks")
