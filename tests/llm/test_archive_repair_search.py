"""Web archive, conversation repair and ranked search against plain restatements, with odd rows. All data is made up."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from souqlens.llm import conversation_repair, ranked_search, web_archive

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PAGES = "page_id long, url string, html string, digest string"


@pytest.fixture(scope="module")
def pages(spark):
    shared = "a page\r\n\r\nWARC/1.1\r\nthat looks like a record é " * 30
    html = [shared, None, "", "short", "long one " * 200]
    rows = [(i, f"http://shop/{i} a\r\nb", html[i % 4], "x") for i in range(200)]
    rows += [(None, None, shared, None), (None, None, None, None), (500, "u", html[4], ""), (500, "u", html[4], "")]
    return spark.createDataFrame(rows, PAGES).repartition(3)


def test_archive_returns_every_page(spark, pages, scratch):
    web_archive.write_archive(pages, f"{scratch}/archive")
    records = web_archive.read_archive(spark, f"{scratch}/archive")
    rows = records.collect()
    shared = max((r["html"] for r in pages.collect() if r["page_id"] == 0))
    holders = [r["page_id"] for r in rows if r["payload"] == shared.encode()]
    assert holders == [196]
    revisits = [r for r in rows if r["record_type"] == "revisit"]
    assert len(revisits) == 50 and {r["refers_to"] for r in revisits} == {196} and {r["payload"] for r in revisits} == {None}
    back = Counter((r["page_id"], bytes(r["payload"])) for r in web_archive.restore(records, ["payload"]).collect())
    assert back == Counter((r["page_id"], (r["html"] or "").encode()) for r in pages.collect())
    head = next(r["headers"] for r in rows if r["page_id"] == 196)
    assert f"sha256:{hashlib.sha256(shared.encode()).hexdigest()}\r\n" in head and "http://shop/196%20a%0D%0Ab\r\n" in head


def test_archive_of_no_pages_and_damaged_payload(spark, pages, scratch):
    web_archive.write_archive(pages.limit(0), f"{scratch}/none")
    assert web_archive.read_archive(spark, f"{scratch}/none").count() == 0
    web_archive.write_archive(pages.filter("page_id = 3"), f"{scratch}/one")
    text = spark.read.text(f"{scratch}/one", wholetext=True).first()[0].replace("short", "shirt")
    spark.createDataFrame([(text,)], "value string").write.text(f"{scratch}/changed", compression="gzip", lineSep="\r\n")
    with pytest.raises(PySparkException, match="does not match digest"):
        web_archive.read_archive(spark, f"{scratch}/changed").collect()


def _cheapest(turns):
    """Shortest path over (turn, state), with the least audit among equals."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return audit
        new = 3 if state == 2 else 2
        heapq.heappush(heap, (cost + 3, audit + "I", i, new))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if fault != "d":
                extra = 3 * (fault == "t")
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, new))
                if (state, initial) in after:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, after[state, initial]))


def test_audit_is_the_least_of_the_cheapest():
    rng = random.Random(2)
    for n in [*range(12)] * 150 + [300]:
        turns = [(rng.choice("suax"), rng.choice(["", "", "t", "d"])) for _ in range(n)]
        assert conversation_repair.cheapest_audit(turns) == _cheapest(turns)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 1, "system", "Be brief.", 0), (1, 2, "user", "Hi!", 0), (1, 3, "assistant", "Hello.", 0),
        (2, 1, "user", "One?", 0), (2, 1, "user", "One?", 0), (2, 4, "assistant", "cut of", 0),
        (3, None, None, None, 0), (None, 7, "user", "Alone.", 0),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, gaps int")
    got = {r["conv_id"]: r for r in conversation_repair.repair_conversations(table).collect()}
    facts = {i: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for i, r in got.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert [tuple(t) for t in got[None]["repaired"]] == [("user", "Alone."), ("assistant", "")] and got[3]["repaired"] == []
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def _ranked(docs, items, k):
    terms = lambda text: Counter(w.translate(LOWER) for w in WORD.findall(text or ""))
    docs = [(i, terms(t)) for i, t in docs]
    n = sum(bool(t) for _, t in docs)
    total = sum(sum(t.values()) for _, t in docs)
    df = Counter(w for _, t in docs for w in t)
    out = set()
    for item, text in items:
        scores = []
        for i, held in docs:
            m = 25 + 75 * sum(held.values()) * n // max(total, 1)
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
            score = sum(c * weight(w) * (10**9 * held[w] // (1000 * held[w] + 8 * m)) for w, c in terms(text).items() if w in held)
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(6)
    names = [a + b for a in ("so", "Né", "ta", "KU", "9") for b in ("", "ra", "ß", "lo", "mi", "x", "zé")]
    text = lambda n: " ".join(names[min(int(rng.expovariate(0.12)), len(names) - 1)] + rng.choice([".", "", "-"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(700)] + [(700, None), (701, "..."), (702, text(30_000))]
    docs += [(800 + i, docs[5][1]) for i in range(30)]
    items = [(i, text(rng.randint(1, 9))) for i in range(25)] + [(90, None), (91, "unheard-of")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    want = _ranked(docs, items, 10)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    assert {tuple(r) for r in ranked_search.search(table, asked).collect()} == want
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", 20)
    assert {tuple(r) for r in ranked_search.search(table, asked).collect()} == want
    assert ranked_search.search(table.limit(0), asked).count() == 0 == ranked_search.search(table, asked.limit(0)).count()


def test_search_with_repeated_rows_and_without_ids(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox"), (5, "a hen"), (6, "a dog"), (7, "a cow")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "fox")], "item_id long, text string")
    found = sorted((r["rank"], r["doc_id"], r["item_id"]) for r in ranked_search.search(docs, items).collect())
    assert found == [(1, None, None), (2, 4, None), (3, 4, None)]
