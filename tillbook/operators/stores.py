"""Deduplicated store lookups. The stores table may contain conflicting rows for the same store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import known
from tillbook.operators.ranking import top_n_per_group


def distinct_stores(df: DataFrame) -> DataFrame:
    """Return the distinct non-null stores in ``df``."""
    return df.select("store").filter(known("store")).distinct()


def unlisted_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the stores that appear in ``df`` but not in the stores table."""
    return distinct_stores(df).join(distinct_stores(stores), "store", "left_anti")


def store_types(stores: DataFrame) -> DataFrame:
    """Return each store's ``store_type``, taking the minimum if its rows conflict."""
    non_null_stores = stores.filter(known("store"))
    return non_null_stores.groupBy("store").agg(F.min("store_type").alias("store_type"))


def store_areas(stores: DataFrame) -> DataFrame:
    """Return each store's row with the largest floor area, dropping stores with no positive area."""
    stores_with_area = stores.filter(known("store") & (F.col("store_size") > 0))
    order_by = [F.desc("store_size"), F.asc_nulls_last("store_type")]
    return top_n_per_group(stores_with_area, ["store"], order_by, 1, "entry").drop(
        "entry"
    )
