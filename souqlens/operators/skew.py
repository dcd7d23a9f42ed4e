"""Joins on keys that may be on a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(left: DataFrame, right: DataFrame, key: str, spread_by: str, counts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Left join on ``key`` in which a frequent key is dealt over several tasks.

    ``counts`` has ``key`` and ``_n``, its rows, or their proportions. At most 1,000 keys can hold a
    thousandth of all rows or more; only these are broadcast, with the number of
    parts they get. Rows of ``left`` go to a part by the hash of ``spread_by``;
    each part gets a copy of the row of ``right``. With ``tasks`` the rows are
    dealt to so many; otherwise Spark chooses the number by their bytes.
    """
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = F.broadcast(counts.filter(F.col("_n") * 1000 >= total).select(key, F.ceil(F.col("_n") * 1000 / total).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    near = left.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_parts")
    far = right.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    if tasks:
        near, far = (side.repartition(tasks, key, "_part") for side in (near, far))
    return near.join(far, [key, "_part"], "left").drop("_part")
