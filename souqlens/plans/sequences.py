"""What buyers purchase after what, over successive order days."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import ROUND_CEILING, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.functions import pct
from souqlens.session import ensure_checkpoint_dir
from souqlens.sources import line_tasks, load_tables

#: Buyers whose days one table of next purchases covers.
BUYERS_AT_ONCE = 2_000


def purchase_histories(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per buyer: ``sequence``, the sets of subcategories bought on each order day, oldest first.

    A day counts once however many orders or lines it has, so even the largest
    buyer's row is bounded by days times subcategories.
    """
    bought = lines.where(F.col("subcategory").isNotNull()).select("order_id", "subcategory")
    bought = bought.join(orders.select("order_id", "customer_id", "order_date"), "order_id")
    days = bought.groupBy("customer_id", "order_date").agg(F.collect_set("subcategory").alias("items"))
    history = F.array_sort(F.collect_list(F.struct("order_date", "items")))
    return days.groupBy("customer_id").agg(history.getField("items").alias("sequence"))


def _next_purchases(histories: pa.Array, items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per item and day the first day from then on when the same buyer bought it, else -1; and each buyer's first day.

    Days are numbered through all buyers, with one empty day after each buyer's last.
    """
    days = histories.flatten()
    length = pc.list_value_length(histories).to_numpy(zero_copy_only=False).astype(np.int64)
    end = np.cumsum(length + 1) - 1
    day = np.arange(len(days)) + np.repeat(np.arange(len(length)), length)
    day = np.repeat(day, pc.list_value_length(days).to_numpy(zero_copy_only=False))
    item = pc.fill_null(pc.index_in(days.flatten(), value_set=items), -1).to_numpy(zero_copy_only=False)
    after = np.full((len(items), end[-1] + 1), end[-1] + 1)
    after[item[item >= 0], day[item >= 0]] = day[item >= 0]
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    return np.where(after < np.repeat(end, length + 1), after, -1), end - length


def _count_longer(items: list[str], sequences: list[tuple[int, ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the buyers who follow each of ``sequences`` and later buy each item."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buyers = np.zeros((len(sequences), len(items)), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BUYERS_AT_ONCE):
                after, first = _next_purchases(batch.column(0).slice(start, BUYERS_AT_ONCE), pa.array(items))
                for n, sequence in enumerate(sequences):
                    day = first
                    # Taking each item as early as possible leaves the most days for the next.
                    for item in sequence:
                        day = after[item, day]
                        day = day[day >= 0] + 1
                    buyers[n] += (after[:, day] >= 0).sum(axis=1)
        n, item = np.nonzero(buyers)
        yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(item), pa.array(buyers[n, item])], ["n", "item", "buyers"])

    return count


def followed_sequences(histories: DataFrame, least: int) -> DataFrame:
    """Every sequence of single subcategories, of any length, that at least ``least`` buyers follow, with their number.

    Sequences grow by one subcategory a pass: only those with enough buyers can
    have longer ones with enough. Each pass counts in all tasks at once. The
    sequences found so far are sent to every task; their number depends on the
    share of buyers asked for, not on how many buyers there are.
    """
    enough = F.col("buyers") >= least
    bought = histories.select(F.explode(F.array_distinct(F.flatten("sequence"))).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    single = bought.where(enough).orderBy("item").collect()
    items = [r["item"] for r in single]
    last = [(n,) for n in range(len(items))]
    found = [([r["item"]], r["buyers"]) for r in single]
    while last:
        counted = histories.mapInArrow(_count_longer(items, last), "n long, item long, buyers long")
        longer = counted.groupBy("n", "item").agg(F.sum("buyers").alias("buyers")).where(enough).collect()
        last = [(*last[r["n"]], r["item"]) for r in longer]
        found += [([items[i] for i in sequence], r["buyers"]) for sequence, r in zip(last, longer, strict=True)]
    return histories.sparkSession.createDataFrame(found, "sequence array<string>, buyers long")


def purchase_sequences(lines: DataFrame, orders: DataFrame, min_share: str = "0.1") -> DataFrame:
    """Every sequence of two or more subcategories that at least ``min_share`` of all buyers follow.

    A buyer follows a sequence by buying its subcategories in its order on ever
    later days; other purchases may lie between. ``confidence_percent`` is the
    share of the buyers of all but the last subcategory who went on to buy it.
    Copies of lines change nothing, so they need not be removed first.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    histories = purchase_histories(lines, orders).repartition(line_tasks(lines), "customer_id").select("sequence").checkpoint()
    buyers = histories.count()
    least = max(int((Decimal(min_share) * buyers).to_integral_value(ROUND_CEILING)), 1)
    followed = followed_sequences(histories, least)
    before = followed.select(F.col("sequence").alias("_before"), F.col("buyers").alias("_buyers"))
    longer = followed.where(F.size("sequence") >= 2).withColumn("_before", F.slice("sequence", 1, F.size("sequence") - 1))
    return longer.join(before, "_before").select(
        "sequence",
        F.size("sequence").alias("length"),
        "buyers",
        pct(F.col("buyers"), F.col("_buyers")).alias("confidence_percent"),
    ).orderBy(F.desc("buyers"), "sequence")


def run_purchase_sequences(spark: SparkSession, tables_dir: str, min_share: str = "0.1") -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchase_sequences(t.raw_lines, t.orders, min_share)
