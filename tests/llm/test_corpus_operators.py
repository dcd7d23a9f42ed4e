"""Corpus operators on small documents made up for the tests: brute force, round trips, accuracy and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souqlens.llm import (
    corpus,
    decontamination,
    isolation,
    line_dedup,
    packing,
    passage_dedup,
    set_join,
    sharding,
    substring_dedup,
    suffix_arrays,
    toxicity,
    weak_quality,
)
from tests.llm import restated

SCHEMA = "doc_id long, text string, kept string, score string, _id string"
INSULTS = ("blorgface", "snurkbrain")  # made up, as is all text here


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "Lo", "mi", "té", "ru", "sa"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", ".", "\n"]) for _ in range(n))
    shared, line = prose(70), "  A line that Many documents hold.\t"
    texts: list[str | None] = [None, "", " \n\t", "one two", "x" * 500, "so " * 300, "é" * 150, prose(4000)]
    for i in range(60):
        text = prose(rng.randint(5, 300))
        texts += [text, text] if i % 9 == 0 else [text + "\n" + line] if i % 4 == 0 else [text[:200] + shared + text[200:]] if i % 5 == 0 else [text]
        if i % 7 == 0:
            texts.append(text.replace("ba", "bo", 2))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "k", "s", "i") for i, t in rows], SCHEMA).repartition(4)


def test_line_dedup(docs, rows):
    out = line_dedup.dedup_lines(docs).collect()
    want = restated.without_shared_lines(rows)
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in out} == {i: v[:2] for i, v in want.items()}
    assert sum(r["n_dropped"] for r in out) > 0
    assert {r["doc_id"]: hashlib.sha256(r["kept_text"].encode()).hexdigest() for r in out} == {i: v[2] for i, v in want.items()}
    named = line_dedup.dedup_lines(docs.withColumnRenamed("score", "_gone")).collect()
    assert {(r["_id"], r["_gone"]) for r in named} == {("i", "s")}


def test_rule_statistics(docs, rows):
    labels = docs.selectExpr("doc_id", "1 quality")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in isolation.judge_quality(docs, labels).collect()} == restated.rule_counts(rows)


def test_every_labelled_document_counts_for_the_quality_threshold(spark):
    n = 25_000
    # The only bad documents, made up of shouted words, come last in the order in which documents are drawn for the trees.
    bad = {r[0] for r in spark.range(n).orderBy(F.xxhash64("id").desc()).limit(5).collect()}
    rng = random.Random(4)
    words = "river stone cloud lamp field tower bread window bucket garden paper winter market".split()
    line = lambda i: " ".join(w.upper() + "!!" if i in bad else w for w in rng.choices(words, k=30))
    table = spark.createDataFrame([(i, line(i), int(i not in bad)) for i in range(n)], "doc_id long, text string, quality int").repartition(8)
    dropped = {r[0] for r in isolation.judge_quality(table.select("doc_id", "text"), table.select("doc_id", "quality")).filter("not base_failed and not kept").collect()}
    assert bad <= dropped
    assert len(dropped) < n // 50


def test_quality_scores_do_not_depend_on_partitions(docs):
    scores = [sorted((r["doc_id"], round(r["quality_score"], 9)) for r in weak_quality.classify_quality(docs.repartition(n)).collect()) for n in (3, 7)]
    assert scores[0] == scores[1]


def test_passage_dedup(docs, rows):
    out = passage_dedup.dedup_passages(docs).collect()
    assert {r[0]: tuple(r)[1:] for r in out} == restated.without_shared_passages(rows)


def test_substring_dedup(docs, rows):
    out = substring_dedup.dedup_substrings(docs).collect()
    assert {r[0]: tuple(r)[1:] for r in out} == restated.without_repeated_strings(rows)


def test_phrase_with_other_text_around_it_makes_no_large_shard(spark):
    rng = random.Random(8)
    phrase = "".join(rng.choice("abcdefgh ") for _ in range(90))
    noise = lambda: "".join(rng.choices("mnopqrst ", k=40))
    rows = [(i, noise() + phrase + ("the same end of some texts" if i % 50 == 0 else noise())) for i in range(15_000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    shards = substring_dedup.shard_rows(corpus.keyed(texts), 100).filter("_bytes is not null").groupBy("_anchor").count()
    assert shards.agg({"count": "max"}).first()[0] <= 10_000
    out = substring_dedup.dedup_substrings(texts).collect()
    assert {r[0]: tuple(r)[1:] for r in out} == restated.without_repeated_strings(rows)


def test_similar_sets(docs, rows):
    out = set_join.link_similar(docs).collect()
    assert {r["_id"]: (r["n_shingles"], r["component_id"]) for r in out} == restated.similar_groups(rows)


def test_long_list_is_compared_in_blocks(spark):
    n = 9_000  # sets of one list; only sets i and i + n / 2 are alike
    rng = np.random.default_rng(4)
    names = rng.permutation(10 * n)[:n].tolist()
    bits = [rng.bytes(128) for _ in range(n // 2)] * 2
    sets = spark.createDataFrame(list(zip(names, [400] * n, bits)), "_set long, _size long, _parity binary")
    lists = sets.selectExpr("7L _gram", "_set", "_set _component")
    blocks = set_join.compared_blocks(lists, sets).groupBy("_gram", "_cell").count()
    assert blocks.agg({"count": "max"}).first()[0] < n
    want = {(max(p), min(p)) for p in zip(names, names[n // 2 :])}
    for closest in (True, False):
        assert {(r["_a"], r["_b"]) for r in set_join.pairs_across(lists, sets, 75, closest).filter("_a is not null").collect()} == want


def test_suffix_array_is_the_sorted_order():
    rng = np.random.default_rng(1)
    for _ in range(50):
        text = rng.integers(97, 100, int(rng.integers(1, 60))).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_arrays.suffix_array(text).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_shards_are_even_and_gapless(docs, rows):
    shards = defaultdict(list)
    for r in sharding.shard_by_bytes(docs, 4).collect():
        shards[r["shard"]].append(r)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 2 * max(len((t or "").encode()) + 16 for _, t in rows)


def test_packing_holds_every_token_once(docs, rows):
    tokenizer = Tokenizer.from_file(_tokenizer())
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in rows}
    bins, seen = defaultdict(list), defaultdict(int)
    for r in packing.pack_documents(docs, _tokenizer(), 512).collect():
        assert zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]) == r["ids_crc32"]
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
        seen[r["doc_id"]] += r["length"]
    assert seen == {i: len(x) for i, x in ids.items()}
    for places in bins.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 512


def test_leaks_are_found_when_edited(spark, docs, rows):
    item = "the quick census of river otters counted forty seven animals near the old stone bridge last winter"
    edited = item.replace("forty seven", "nearly fifty").replace("old ", "")
    more = spark.createDataFrame([(1000, "Intro. " + item.upper() + " End.", "", "", ""), (1001, "Well, " + edited, "", "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs.unionAll(more), benchmark).collect()}
    assert set(found) == {(1000, 7), (1001, 7)} and found[1000, 7] == 1 > found[1001, 7]


@pytest.mark.parametrize("every", [4, 5])
def test_leaks_are_found_when_many_words_are_replaced(spark, docs, every):
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "lamp", "field") for b in ("ton", "mark", "let", "wick", "by", "ham", "den", "sey")]
    edited = [f"other{i}" if i % every == every - 1 else w for i, w in enumerate(words)]
    more = spark.createDataFrame([(1000, " ".join(edited), "", "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_leaks(docs.unionAll(more), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1000, 7)] and 0.5 <= found[0]["score"] < 1


def test_quality_and_toxicity_on_labelled_rows(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "lo", "mi", "te", "ru", "sa"]) for _ in range(rng.randint(1, 4)))
    made = []
    for i in range(400):
        words = [word() for _ in range(60)]
        junk, toxic = i % 8 == 0, i % 5 == 1
        if toxic:
            words[rng.randrange(60)] = rng.choice(INSULTS)
        made.append((i, " ".join(w.upper() + "!!" if junk else w for w in words), int(not junk), int(toxic)))
    table = spark.createDataFrame(made, "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    good = {r[0]: bool(r[2]) for r in made}
    assert {r["doc_id"]: r["kept"] for r in weak_quality.classify_quality(docs).collect()} == good
    judged = {r["doc_id"]: r["kept"] for r in isolation.judge_quality(docs, labels).collect()}
    assert sum(judged[i] == good[i] for i in good) >= 390
    # Insults made up for the test, spelt out in ways that no labelled text has.
    spelt = [mark.join(w) for w in INSULTS for mark in (".", "-", " ", "..", " * ")]
    more = spark.createDataFrame([(1000 + i, f"bala mite {w} rusa lomi") for i, w in enumerate(spelt)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.unionAll(more), labels).collect()}
    assert sum((scores[i] >= 0.5) == bool(t) for i, _, _, t in made) >= 390
    assert [w for i, w in enumerate(spelt) if scores[1000 + i] < 0.5] == []


def test_ordinary_words_that_insult_together(spark):
    rng = random.Random(6)
    common = "river stone cloud lamp field empty tower bread window bucket garden paper winter market".split()
    made = []
    for i in range(600):
        words = [w for w in rng.choices(common, k=60)]
        words = [w for k, w in enumerate(words) if not (w == "bucket" and k and words[k - 1] == "empty")]
        words = " ".join(words).replace("empty bucket", "empty").split()
        if i % 5 == 1:  # an insult made up for the test
            words[20:20] = ["empty", "bucket"]
        made.append((i, " ".join(words), int(i % 5 == 1)))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    more = spark.createDataFrame([(1000, "you Empty - b.u.c.k.e.t you"), (1001, "an empty river and a bucket"), (1002, "... !"), (1003, None)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table.select("doc_id", "text").unionAll(more), table.select("doc_id", "toxic")).collect()}
    assert sum((scores[i] >= 0.5) == bool(t) for i, _, t in made) >= 590
    assert scores[1000] >= 0.5 > max(scores[i] for i in (1001, 1002, 1003))


def test_items_without_id_and_phrases_of_all_items(spark):
    phrase = "as everybody in this town knows"
    own = lambda i: " ".join(f"{w}{i}" for w in ("river", "stone", "cloud", "lamp", "field", "tower"))
    items = spark.createDataFrame([(i or None, f"{phrase} {own(i)}") for i in range(40)], "item_id long, text string")
    texts = spark.createDataFrame([(i, f"{phrase} nothing{i} of{i} note{i}" if i else f"{phrase} {own(0)}") for i in range(60)], "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(texts, items).collect()] == [(0, None)]
    grams = spark.createDataFrame([(i, g) for i in range(40) for g in (1, 100 + i, 200 + i)], "_item long, _gram long")
    found = spark.createDataFrame([([1, 100 + i % 40, 200 + i % 40],) for i in range(60)], "_grams array<long>")
    assert decontamination.rare_seeds(grams, found).filter("_gram = 1").count() == 0


def test_repeated_row_keeps_its_text(spark):
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh ", k=419))
    docs = spark.createDataFrame([(3, text), (3, text), (9, text), (None, text + "!"), (None, text + "!")], "doc_id long, text string")
    for parts in (1, 5):
        out = {(r["doc_id"], r["n_removed"]) for r in substring_dedup.dedup_substrings(docs.repartition(parts)).collect()}
        assert out == {(None, 0), (3, 419), (9, 419)}
        out = {(r["doc_id"], r["n_removed"]) for r in substring_dedup.dedup_substrings(docs.filter("doc_id > 0").repartition(parts)).collect()}
        assert out == {(3, 0), (9, 419)}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    odd = spark.createDataFrame([(None, "a b c d e f", "", "", ""), (1, None, "", "", ""), (1, "a b c d e f", "", "", ""), (1, "a b c d e f", "", "", "")], SCHEMA)
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        jobs = (line_dedup.dedup_lines, passage_dedup.dedup_passages, substring_dedup.dedup_substrings, set_join.link_similar, weak_quality.classify_quality)
        for job in jobs:
            assert job(docs).count() == n, job.__name__
        assert sharding.shard_by_bytes(docs, 3).count() == n
        assert packing.pack_documents(docs, _tokenizer()).count() == n
