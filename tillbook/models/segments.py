"""Segments of stores whose sales have the same shape over the year, whatever their size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import cached, run_concurrently
from tillbook.sources.scratch import materialize

SHARE_COLUMNS = ("share_q1", "share_q2", "share_q3", "share_q4")

_PROFILES_PER_TASK = 250_000
# Enough sampling steps to find distinct starting centres even when most profiles nearly coincide.
_SEEDING_STEPS = 4


def quarterly_profiles(dated: DataFrame) -> DataFrame:
    """Each store's mean week per quarter as shares of one, if all four means are positive."""
    quarter = F.quarter("real_date")
    means = dated.groupBy("store").agg(
        *[
            F.avg(F.when(quarter == q, F.col("cents"))).alias(s)
            for q, s in enumerate(SHARE_COLUMNS, 1)
        ]
    )
    year = sum(F.col(share) for share in SHARE_COLUMNS)
    complete = means.filter((year < float("inf")) & (F.least(*SHARE_COLUMNS) > 0))
    return complete.select(
        "store", *[(F.col(share) / year).alias(share) for share in SHARE_COLUMNS]
    )


def segment_stores(dated: DataFrame, segments: int = 4, restarts: int = 8) -> DataFrame:
    """The quarterly profiles, each with its k-means ``segment``, numbered from 0.

    k-means can settle in a poor local optimum, so the best of several seeded fits is kept.
    """
    profiles = materialize(quarterly_profiles(dated))
    centres = _fit_best_centres(profiles, segments, restarts)
    distances = F.array(*map(_squared_distance, centres)).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("segment", nearest.cast("int"))


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.col(share) - value) ** 2
        for share, value in zip(SHARE_COLUMNS, centre, strict=True)
    )


def _fit_best_centres(
    profiles: DataFrame, segments: int, restarts: int
) -> list[list[float]]:
    count = profiles.count()
    if count == 0:
        return []
    # Seeding samples by position. With a layout that depends on the data alone, a rerun finds the
    # same segments on any cluster.
    tasks = -(-count // _PROFILES_PER_TASK)
    ordered = profiles.repartition(tasks, "store").sortWithinPartitions("store")
    with cached(
        ordered.select(array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"))
    ) as points:
        models = run_concurrently(
            profiles.sparkSession,
            lambda seed: KMeans(k=segments, seed=seed, initSteps=_SEEDING_STEPS).fit(
                points
            ),
            range(restarts),
        )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best.clusterCenters())
