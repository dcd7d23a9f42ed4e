"""Exact global ordering operators without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
rows are range-partitioned on the full ordering (which is made unique by a
key), sorted inside each partition and numbered with
``monotonically_increasing_id``, whose upper bits are the partition index
and lower bits the position inside it. The numbered rows are checkpointed so
that partition membership is fixed even if a stage is recomputed after an
executor loss; a second pass adds each partition's offset, taken from a table
of per-partition counts whose size is bounded by the partition count times
the number of groups.

Hot values are harmless: the range key includes a unique tie-breaker, so one
repeated value is split across partitions like any other range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqlens.functions.numeric import int_div
from souqlens.session import ensure_checkpoint_dir

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    name: str = "row_number",
    partitions: int | None = None,
    with_group_size: str | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add a 1-based row number over ``order_by`` (restarting per ``group_by``).

    ``order_by`` must be a total order (end it with a unique column). The
    number of distinct groups must be small: it multiplies the size of the
    broadcast offset table. ``with_group_size`` names an optional column that
    receives the number of rows in the row's group.

    Range partitioning samples its input in a separate pass, so an input
    that is expensive to compute is checkpointed first
    (``materialize_input``); pass False when the input is already cheap to
    read, such as the output of a previous call.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = _partition_count(df, partitions)
    if materialize_input:
        df = df.checkpoint(eager=True)
    group_cols = [F.col(g) for g in group_by]
    numbered = (
        df.repartitionByRange(n_parts, *group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumn("_gpos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn("_gpid", F.shiftrightunsigned("_gpos", _POS_BITS)).withColumn(
        "_gpos", F.col("_gpos").bitwiseAND(F.lit(_POS_MASK))
    )
    keys = ["_gpid", *group_by]
    per_part = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_gcnt"), F.min("_gpos").alias("_gfirst"))
    running = Window.partitionBy(*group_by).orderBy("_gpid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_by)
    offsets = per_part.select(
        *keys,
        "_gfirst",
        F.coalesce(F.sum("_gcnt").over(running), F.lit(0)).alias("_goffset"),
        F.sum("_gcnt").over(whole).alias("_gsize"),
    )
    out = numbered.join(F.broadcast(offsets), keys, "inner")
    out = out.withColumn(name, (F.col("_goffset") + F.col("_gpos") - F.col("_gfirst") + 1).cast("long"))
    if with_group_size:
        out = out.withColumn(with_group_size, F.col("_gsize").cast("long"))
    return out.drop("_gpid", "_gpos", "_gfirst", "_goffset", "_gsize")


def tile_of(row_number: Column, n: Column, tiles: int) -> Column:
    """Tile 1..``tiles`` of a 1-based row number among ``n`` rows.

    Tiles hold ``n div tiles`` or one more rows, larger tiles first, as SQL
    ``NTILE`` does.
    """
    n = n.cast("long")
    q = int_div(n, F.lit(tiles))
    m = n - q * tiles
    big = m * (q + 1)
    first = int_div(row_number - 1, q + 1) + 1
    rest = m + int_div(row_number - big - 1, F.when(q > 0, q)) + 1
    return F.when(row_number <= big, first).otherwise(rest).cast("int")


#: Parts of each group that are counted to find out where its tiles end.
TILE_BLOCKS = 256


def _tile_ends(df: DataFrame, tiles: int, place: str, group_by: Sequence[str], partitions: int | None) -> DataFrame:
    """Per group the last ``place`` of tile 1, 2, ... as ``_end1``, ``_end2``, ...; no row for groups of one tile.

    Rows are counted in blocks of places. Only the blocks in which a tile ends,
    a few of ``TILE_BLOCKS`` per group, are put in order row by row.
    """
    width = (df.agg(F.max(place)).first()[0] or 0) // TILE_BLOCKS + 1
    rows = df.select(*group_by, F.col(place).alias("_place"), int_div(F.col(place), F.lit(width)).alias("_block"))
    keys = [*group_by, "_block"]
    group = Window.partitionBy(*group_by)
    before = group.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("_size")
    )
    first = tile_of(F.col("_before") + 1, F.col("_size"), tiles)
    following = tile_of(F.least(F.col("_before") + F.col("_n") + 1, "_size"), F.col("_size"), tiles)
    near = rows.join(F.broadcast(blocks.where(first < following)), keys).repartition(_partition_count(df, partitions), *keys)
    row_number = F.col("_before") + F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))
    tiled = near.withColumn("_tile", tile_of(row_number, F.col("_size"), tiles))
    ends = [F.max(F.when(F.col("_tile") == t, F.col("_place"))).alias(f"_end{t}") for t in range(1, tiles)]
    return tiled.groupBy(*group_by).agg(*ends).checkpoint(eager=True)


def global_ntile(
    df: DataFrame,
    tiles: int,
    order_by: Sequence[Column] | str,
    name: str,
    group_by: Sequence[str] = (),
    partitions: int | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """``NTILE(tiles) OVER ([PARTITION BY group_by] ORDER BY order_by)``, computed in parallel.

    ``order_by`` may instead name a column of whole numbers from 0, not null
    and different in all rows of a group, such as a ``global_row_number`` over
    more than the group. Rows then stay where they are and are compared with
    the ends of the tiles, for which ``df`` is read several times: it should be
    cheap to read. Group columns must not be null.
    """
    if isinstance(order_by, str):
        ensure_checkpoint_dir(df.sparkSession)
        ends = _tile_ends(df, tiles, order_by, group_by, partitions)
        later = [F.coalesce(F.col(order_by) > F.col(f"_end{t}"), F.lit(False)).cast("int") for t in range(1, tiles)]
        tile = sum(later, F.lit(1))
        return df.join(F.broadcast(ends), list(group_by) or None, "left").select(*df.columns, tile.alias(name))
    rn = global_row_number(
        df, order_by, group_by, name="_ntile_rn", partitions=partitions, with_group_size="_ntile_n",
        materialize_input=materialize_input,
    )
    return rn.withColumn(name, tile_of(F.col("_ntile_rn"), F.col("_ntile_n"), tiles)).drop("_ntile_rn", "_ntile_n")


def global_rank_desc(
    df: DataFrame,
    value: str,
    tie_breaker: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """``RANK() OVER (ORDER BY value DESC)`` over all rows, computed in parallel.

    Equal values share the smallest row number among them; gaps follow. NULL
    values rank last. ``tie_breaker`` columns must make the order unique.
    """
    order = [F.col(value).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_breaker]]
    rn = global_row_number(df, order, name="_rank_rn", partitions=partitions)
    firsts = rn.groupBy(F.col(value).alias("_rank_value")).agg(F.min("_rank_rn").alias(name))
    joined = rn.join(firsts, rn[value].eqNullSafe(firsts["_rank_value"]), "inner")
    return joined.withColumn(name, F.col(name).cast("int")).drop("_rank_rn", "_rank_value")


def rank_desc_within(value: str, partition_by: Sequence[str]) -> Column:
    """``RANK() OVER (PARTITION BY ... ORDER BY value DESC)`` for many small groups."""
    return F.rank().over(Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())).cast("int")


def rank_counts_within(df: DataFrame, count: str, group_by: str, rank: str, total: str) -> DataFrame:
    """Add ``RANK() OVER (PARTITION BY group_by ORDER BY count DESC)`` and the group's sum of ``count``.

    For groups of any size: the window runs over the distinct counts of a
    group, not over its rows. ``count`` holds whole numbers from 1, so a group
    that sums to ``n`` has at most ``sqrt(2 * n)`` distinct ones. The results
    then join the rows on group and count. A null group is a group.
    """
    same = df.groupBy(F.col(group_by).alias("_group"), F.col(count).alias("_count")).agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_group")
    above = whole.orderBy(F.col("_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = same.select(
        "_group",
        "_count",
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int").alias(rank),
        F.sum(F.col("_rows") * F.col("_count")).over(whole).alias(total),
    )
    match = df[group_by].eqNullSafe(ranked["_group"]) & (df[count] == ranked["_count"])
    return df.join(ranked, match, "inner").drop("_group", "_count")
