"""Exact Jaccard join of word n-gram sets that uses relations between sets to skip work.

A set's shingles are ordered with common ones last and by hash otherwise. Two
sets of the wanted similarity then share one of their first shingles, so only
these enter the index lists. Lists are read in blocks by position and a block
is skipped where no partner can follow: lists of one set, lists whose sets
all belong to one component already, and pairs whose sizes or parity bits
differ too much for the threshold.

First every set is compared with one leader of each of its lists, which
settles groups of copies in as many comparisons as they have members. Later
passes derive answers from these: members of one component need no further
comparison, so only pairs across components are left, at first the closest
pair for two components of a list, then all others of the lists that had more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm.components import components
from souqlens.llm.corpus import NULL_ID, documents, keyed, sieve, sifted, stored
from souqlens.llm.textarrays import LOWER_VALUE, hash_ranges, hash_runs, hash_spans, mix, slices, word_bounds

#: Parity bits of a set: bit i is set if an odd number of shingles fall on it.
PARITY_WORDS = 16
#: Shingles compared at once when common ones are looked for.
MAX_COMPARED = 4_000_000
#: Rows of a list that are compared with the rest of it at once.
BLOCK = 128
#: Sets that a long list is cut into blocks of; each pair of blocks is compared on its own.
LIST_BLOCK = 4096
#: Pairs that a task gathers before it hands them on.
MAX_PAIRS = 1_000_000


def shingle_sets(data: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all rows, in hash order within a row, and each row's bounds.

    Words are compared with A-Z in lower case. A text with fewer than ``k``
    words is one shingle, a text without words has none.
    """
    starts, ends, first = word_bounds(data, rows)
    words = hash_ranges(data, starts, ends, LOWER_VALUE)
    grams = hash_runs(words, k)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    inside = row[: len(grams)] == row[k - 1 : k - 1 + len(grams)]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < k))
    grams = np.concatenate([grams[inside], hash_spans(words, first[short], first[short + 1])])
    row = np.concatenate([row[: len(inside)][inside], short])
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(rows)))


def _set_hash(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def common_shingles(texts: DataFrame, k: int) -> np.ndarray:
    """A sieve of shingles that two different texts of one batch share: any shingle in many texts is there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        seen: set[int] = set()

        def repeated() -> pa.RecordBatch:
            grams = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(np.unique(grams[1:][grams[1:] == grams[:-1]]).view(np.int64))], ["_gram"])

        for batch in batches:
            for _, _, data, rows in slices(batch.column("_text")):
                grams, bounds = shingle_sets(data, rows, k)
                for name, a, b in zip(_set_hash(grams, bounds).tolist(), bounds[:-1], bounds[1:]):
                    if name not in seen:
                        seen.add(name)
                        held.append(grams[a:b])
                if sum(map(len, held)) > MAX_COMPARED:
                    yield repeated()
                    held, seen = [], set()
        yield repeated()

    return sieve(texts.select("_text").mapInArrow(run, "_gram long"), "_gram")


def described_sets(texts: DataFrame, k: int) -> DataFrame:
    """``_id``, ``_key``, ``_set`` (hash of the set), ``_size``, ``_parity`` and ``_wide`` of every text.

    ``_parity`` has the same width for all sets. Long sets would fill it, so
    they also have ``_wide``, with at least two bits a shingle; it is null for others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, end, data, rows in slices(batch.column("_text")):
                grams, bounds = shingle_sets(data, rows, k)
                size, least = np.diff(bounds), 64 * PARITY_WORDS
                width = least << np.ceil(np.log2(np.maximum(2 * size / least, 1))).astype(np.int64)
                edge = np.concatenate([[0], np.cumsum(width)])
                bit = (grams & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64) + np.repeat(edge[:-1], size)
                odd = np.packbits((np.bincount(bit, minlength=edge[-1]) & 1).astype(bool))
                bits = [odd[a:b] for a, b in zip(edge[:-1] // 8, edge[1:] // 8)]
                parity = pa.array([folded(row, least // 8).tobytes() for row in bits], pa.binary())
                wide = pa.array([row.tobytes() if len(row) > least // 8 else None for row in bits], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id")[top:end], batch.column("_key")[top:end], pa.array(_set_hash(grams, bounds)), pa.array(size), parity, wide],
                    ["_id", "_key", "_set", "_size", "_parity", "_wide"],
                )

    return texts.mapInArrow(run, "_id long, _key long, _set long, _size long, _parity binary, _wide binary")


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The parity bits that the same set has in only ``size`` bytes."""
    return bits if len(bits) == size else np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def index_entries(texts: DataFrame, k: int, percent: int, common: np.ndarray, shared: np.ndarray | None = None) -> DataFrame:
    """``_gram`` and ``_set`` for the first shingles of every set, only those in the sieve ``shared`` if given.

    A task lists equal sets once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, rows in slices(batch.column("_text")):
                grams, bounds = shingle_sets(data, rows, k)
                names, size = _set_hash(grams, bounds), np.diff(bounds)
                new = np.array([not (name in seen or seen.add(name)) for name in names.tolist()], bool)
                row = np.repeat(np.arange(len(size)), size)
                grams = grams[np.lexsort((grams, sifted(common, grams), row))]
                # A partner shares at least percent of this set, so it misses at most the rest.
                need = np.where(new, size - (percent * size + 99) // 100 + 1, 0)
                taken = np.arange(len(grams)) - bounds[row] < need[row]
                grams, row = grams[taken], row[taken]
                if shared is not None:
                    held = sifted(shared, grams)
                    grams, row = grams[held], row[held]
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(names[row])], ["_gram", "_set"])

    return texts.select("_text").mapInArrow(run, "_gram long, _set long")


def whole_sets(texts: DataFrame, k: int, wanted: np.ndarray) -> DataFrame:
    """``_set``, ``_size`` and ``_grams`` of the texts whose ``_row`` is in the sieve ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            batch = batch.filter(pa.array(sifted(wanted, batch.column("_row").to_numpy().view(np.uint64))))
            for _, _, data, rows in slices(batch.column("_text")):
                grams, bounds = shingle_sets(data, rows, k)
                names = _set_hash(grams, bounds)
                new = [i for i, name in enumerate(names.tolist()) if not (name in seen or seen.add(name))]
                sets = [grams[bounds[i] : bounds[i + 1]].view(np.int64) for i in new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[new], pa.int64()), pa.array([len(x) for x in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                    ["_set", "_size", "_grams"],
                )

    rows = texts.select(F.xxhash64("_id", "_key").alias("_row"), "_text")
    return rows.mapInArrow(run, "_set long, _size long, _grams array<long>").dropDuplicates(["_set"])


def near_when_wide(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those of long sets that their wide parity bits rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for p, q, n, m in zip(*(batch.column(c).to_pylist() for c in ("_p", "_q", "_n", "_m"))):
                if p is None or q is None:
                    near.append(True)
                    continue
                x, y = np.frombuffer(p, np.uint8), np.frombuffer(q, np.uint8)
                size = min(len(x), len(y))
                apart = int(np.bitwise_count(folded(x, size) ^ folded(y, size)).sum(dtype=np.int64))
                near.append((100 + percent) * apart <= (100 - percent) * (n + m))
            yield batch.select(["_a", "_b"]).filter(pa.array(near, pa.bool_()))

    wide = index.filter("_wide is not null").select("_set", "_size", "_wide").dropDuplicates(["_set"])
    a, b = wide.toDF("_a", "_n", "_p"), wide.toDF("_b", "_m", "_q")
    return pairs.join(a, "_a", "left").join(b, "_b", "left").mapInArrow(run, "_a long, _b long")


def exact_links(pairs: DataFrame, index: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``_a``, ``_b``) whose sets have a Jaccard similarity of ``percent`` or more.

    One text of every set in ``pairs`` is shingled again; ``index`` says which.
    """
    pairs = stored(near_when_wide(pairs, index, percent))
    named = pairs.select(F.explode(F.array("_a", "_b")).alias("_set")).distinct()
    first = index.join(named, "_set").groupBy("_set").agg(F.min(F.struct("_id", "_key")).alias("_first"))
    sets = stored(whole_sets(texts, k, sieve(first.select(F.xxhash64("_first._id", "_first._key").alias("_row")), "_row")))
    a = sets.select(F.col("_set").alias("_a"), F.col("_size").alias("_n"), F.col("_grams").alias("_x"))
    b = sets.select(F.col("_set").alias("_b"), F.col("_size").alias("_m"), F.col("_grams").alias("_y"))
    both = F.size(F.array_intersect("_x", "_y")).cast("long")
    return pairs.join(a, "_a").join(b, "_b").filter(100 * both >= percent * (F.col("_n") + F.col("_m") - both)).select("_a", "_b")


def pairs_across(lists: DataFrame, sets: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs of sets in one list, but in different components, that size and parity bits allow.

    ``lists`` has ``_gram``, ``_set`` and ``_component``; ``sets`` has ``_set``,
    ``_size`` and ``_parity``. With ``closest``, only the pair with the fewest differing
    bits is returned for two components of a block; lists in which this left out
    others are returned as rows with only ``_gram``. Long lists are cut into blocks
    whose pairs are spread over tasks. A pair or list may be returned several times.
    """

    def in_list(names: np.ndarray, size: np.ndarray, bits: np.ndarray, part: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
        order = np.argsort(size, kind="stable")
        names, size, bits, part, side = names[order], size[order], bits[order], part[order], side[order]
        for a in range(0, len(names) - 1, BLOCK):
            # Sorted by size, so all beyond this position are too large for the block.
            b = int(np.searchsorted(size * percent, 100 * size[min(a + BLOCK, len(size)) - 1], side="right"))
            i, j = np.nonzero((part[a : a + BLOCK, None] != part[None, a:b]) & (np.arange(min(BLOCK, len(names) - a))[:, None] < np.arange(b - a)[None, :]))
            i, j = i + a, j + a
            # Sets of one side meet where their block is compared with itself; there, all sides are 0.
            ok = (100 * size[i] >= percent * size[j]) & ((side[i] != side[j]) | (side[i] == 0))
            i, j = i[ok], j[ok]
            apart = np.concatenate([np.bitwise_count(bits[i[s : s + 65536]] ^ bits[j[s : s + 65536]]).sum(axis=1, dtype=np.int64) for s in range(0, len(i), 65536)] or [i])
            ok = (100 + percent) * apart <= (100 - percent) * (size[i] + size[j])
            i, j, apart = i[ok], j[ok], apart[ok]
            found = len(i)
            if closest and found:
                low, high = np.minimum(part[i], part[j]), np.maximum(part[i], part[j])
                order = np.lexsort((apart, high, low))
                low, high = low[order], high[order]
                first = np.ones(len(order), bool)
                first[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
                i, j = i[order][first], j[order][first]
            yield np.stack([np.maximum(names[i], names[j]), np.minimum(names[i], names[j])], axis=1), len(i) < found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed_on(links: list[np.ndarray], open_lists: set[int]) -> pa.RecordBatch:
            a, b = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *links]), axis=0).T
            none = lambda n: pa.nulls(n, pa.int64())
            return pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([pa.array(a), none(len(open_lists))]),
                    pa.concat_arrays([pa.array(b), none(len(open_lists))]),
                    pa.concat_arrays([none(len(a)), pa.array(sorted(open_lists), pa.int64())]),
                ],
                ["_a", "_b", "_gram"],
            )

        def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
            gram, cell = table.column("_gram").to_numpy(), table.column("_cell").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero((gram[1:] != gram[:-1]) | (cell[1:] != cell[:-1])) + 1, [len(gram)]])
            names, size, part, side = (table.column(c).to_numpy() for c in ("_set", "_size", "_component", "_side"))
            bits = np.frombuffer(b"".join(table.column("_parity").to_pylist()), np.uint64).reshape(-1, PARITY_WORDS)
            links, open_lists, n = [], set(), 0
            for s, e in zip(edges, edges[1:]):
                for pairs, more in in_list(names[s:e], size[s:e], bits[s:e], part[s:e], side[s:e]):
                    links.append(pairs)
                    n += len(pairs)
                    if more:
                        open_lists.add(int(gram[s]))
                    if n >= MAX_PAIRS:
                        yield handed_on(links, open_lists)
                        links, open_lists, n = [], set(), 0
            yield handed_on(links, open_lists)

        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            gram, cell = table.column("_gram").to_numpy(), table.column("_cell").to_numpy()
            # The last list or pair of blocks may go on in the next batch.
            last = int(np.flatnonzero((gram == gram[-1]) & (cell == cell[-1]))[0])
            held = table.slice(last)
            if last:
                yield from found(table.slice(0, last))
        if held is not None:
            yield from found(held)

    return compared_blocks(lists, sets).mapInArrow(run, "_a long, _b long, _gram long")


def compared_blocks(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of lists with several components, one row for every pair of blocks (``_cell``) that a set is compared in.

    Lists of up to ``LIST_BLOCK`` sets are one block. ``_side`` is 0 where a
    block is compared with itself, else it tells the two blocks apart.
    """
    several = lists.groupBy("_gram").agg(F.min("_component").alias("_low"), F.max("_component").alias("_high"), F.count("*").alias("_n"))
    several = several.filter("_low < _high").select("_gram", F.ceil(F.col("_n") / LIST_BLOCK).alias("_blocks"))
    rows = (
        lists.join(several, "_gram")
        .join(sets, "_set")
        .withColumn("_own", F.expr("pmod(_set, _blocks)"))
        .withColumn("_other", F.explode(F.expr("sequence(0L, _blocks - 1)")))
        .withColumn("_cell", F.expr("least(_own, _other) * _blocks + greatest(_own, _other)"))
        .withColumn("_side", F.expr("case when _own = _other then 0 when _own < _other then 1 else 2 end"))
        .select("_gram", "_cell", "_side", "_set", "_size", "_parity", "_component")
    )
    # Partitioned by a hash of the gram: a plain "_gram" matches the join below, so Spark would drop the
    # exchange, and adaptive execution could then split a list over tasks.
    return rows.repartition(F.xxhash64("_gram", "_cell")).sortWithinPartitions("_gram", "_cell")


def link_similar(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose sets of ``k``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``_id``, ``_key``, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to. Documents without words are linked with
    nothing; equal sets always are.
    """
    texts = keyed(docs)
    index = stored(described_sets(texts, k))
    sets = index.filter("_size > 0").select("_set", "_size", "_parity").dropDuplicates(["_set"])
    common = common_shingles(texts, k)
    # A sieve only looks at the first bits, so 40 of them are enough to count by.
    entries = index_entries(texts, k, percent, common).groupBy(F.col("_gram").bitwiseAND(-(1 << 24)).alias("_gram"))
    shared = sieve(entries.agg(F.count("*").alias("_n")).filter("_n > 1"), "_gram")
    lists = stored(index_entries(texts, k, percent, common, shared))
    leaders = lists.groupBy("_gram").agg(F.min("_set").alias("_b"), F.max("_set").alias("_last")).filter("_b < _last")
    lists = stored(lists.join(stored(leaders.drop("_last")), "_gram").distinct())
    to_leader = lists.filter("_set != _b").select(F.col("_set").alias("_a"), "_b").distinct()
    links = stored(exact_links(_near(to_leader, sets, percent), index, texts, k, percent))
    for closest in (True, False):
        parts = stored(components(links))
        rows = (
            lists.select("_gram", "_set")
            .join(parts.withColumnRenamed("_node", "_set"), "_set", "left")
            .withColumn("_component", F.coalesce("_component", "_set"))
        )
        found = stored(pairs_across(rows, sets, percent, closest))
        pairs = found.filter("_a is not null").select("_a", "_b").distinct()
        links = stored(links.unionAll(exact_links(pairs, index, texts, k, percent)))
        # All pairs of the other lists have been compared by now.
        lists = lists.join(found.filter("_gram is not null").select("_gram"), "_gram", "left_semi")
    parts = components(links).withColumnRenamed("_node", "_set")
    index = index.drop("_parity", "_wide").join(stored(parts), "_set", "left").withColumn("_component", F.coalesce("_component", "_set"))
    lowest = stored(index.filter("_size > 0").groupBy("_component").agg(F.min("_id").alias("_low")))
    return index.join(lowest, "_component", "left").select(
        "_id", "_key", F.col("_size").alias("n_shingles"), F.coalesce("_low", "_id").alias("component_id")
    )


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that sizes or parity bits rule out."""
    side = lambda name, n, bits: sets.select(F.col("_set").alias(name), F.col("_size").alias(n), F.hex("_parity").alias(bits))
    words = [
        F.bit_count(F.conv(F.substring("_p", 1 + 16 * i, 16), 16, -10).cast("long").bitwiseXOR(F.conv(F.substring("_q", 1 + 16 * i, 16), 16, -10).cast("long")))
        for i in range(PARITY_WORDS)
    ]
    apart = sum(words[1:], words[0])
    return (
        pairs.join(side("_a", "_n", "_p"), "_a").join(side("_b", "_m", "_q"), "_b")
        .filter(f"100 * least(_n, _m) >= {percent} * greatest(_n, _m)")
        .filter((100 + percent) * apart <= (100 - percent) * (F.col("_n") + F.col("_m")))
        .select("_a", "_b")
    )


def run_set_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicates for all documents."""
    joined = link_similar(documents(spark, tables_dir))
    whole = lambda c: F.when(F.col(c) != NULL_ID, F.col(c))
    return joined.select(whole("_id").alias("doc_id"), "n_shingles", whole("component_id").alias("component_id"))
