"""Even sharding by histogram sort.

Every document has a place on a line of 63-bit keys: texts in hash order, so
that equal texts are neighbours, and copies of one text in hash order of their
ids, so that even a text that fills a third of the corpus can be cut. The
splitters between shards are found by counting: each round counts the exact
bytes below evenly spaced probes inside every splitter's interval, across all
partitions, and narrows the interval to the two probes around its target. Only
these counts reach the driver. Then one exchange sorts the rows into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.corpus import documents, stored
from souqlens.operators.ranking import global_row_number

KEY_BITS = 63
#: A round divides each interval by ``1 << PROBE_BITS``; it returns at most that many counts per splitter.
PROBE_BITS = 10


def byte_splitters(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The last key of each shard but the last, which part ``rows`` (``_place``, ``size``) into ``shards`` of equal bytes.

    A splitter is final when it misses its target by at most ``tolerance`` of
    a shard, or when no row lies between it and the target.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    found: dict[int, int] = {}
    # splitter -> (interval number at this width, bytes below the interval)
    open_at = {i: (0, 0) for i in range(1, shards)}
    bits = KEY_BITS
    while open_at:
        step = min(PROBE_BITS, bits)
        cells = sorted({cell for cell, _ in open_at.values()})
        inside = rows if cells == [0] and bits == KEY_BITS else rows.filter(F.shiftright("_place", bits).isin(cells))
        counts: dict[int, list[tuple[int, int, int]]] = {}
        for probe, size, n in (
            inside.groupBy(F.shiftright("_place", bits - step).alias("probe"))
            .agg(F.sum("size"), F.count("*"))
            .orderBy("probe")
            .collect()
        ):
            counts.setdefault(probe >> step, []).append((probe, size, n))
        bits -= step
        still = {}
        for i, (cell, below) in open_at.items():
            target = total * i / shards
            last = ((cell + 1) << (bits + step)) - 1
            for probe, size, n in counts.get(cell, []):
                if below + size < target:
                    below += size
                    continue
                low, high = target - below, below + size - target
                if min(low, high) <= allowed or n == 1 or bits == 0:
                    last = ((probe if low <= high else probe + 1) << bits) - 1
                else:
                    still[i] = (probe, below)
                break
            if i not in still:
                found[i] = last
        open_at = still
    return [found[i] for i in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Put all rows into ``shards`` shards of nearly equal size.

    A row's size is the UTF-8 length of its text plus 16; a null text counts
    as empty. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, the gapless position in the shard. Equal texts are neighbours
    and are parted only where a shard ends. Rows that agree in ``doc_id`` and
    text always share a shard. No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    # 39 bits of the text's hash above 24 bits of the id's.
    place = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 25), 24).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 40)
    )
    rows = stored(docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place.alias("_place"),
    ))
    splitters = F.lit(byte_splitters(rows, shards)).cast("array<bigint>")
    dealt = rows.withColumn("shard", F.size(F.filter(splitters, lambda s: s < F.col("_place"))).cast("int"))
    order = [F.col("_place"), F.col("doc_id").asc_nulls_first(), F.col("text_crc32")]
    placed = global_row_number(dealt, order, ["shard"], name="slot", materialize_input=False)
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_by_bytes(documents(spark, tables_dir), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
