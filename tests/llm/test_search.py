"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from dugout.llm import jobs, search
from dugout.session import run_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}
DOCUMENTS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string, rank string"


def plain_ranking(documents, items, k):
    """Every document scored for every item, straight from the definition."""
    counts = [(d, Counter(TERM.findall((text or "").translate(LOWER)))) for d, text in documents]
    texts, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for d, c in counts:
            damping = 50 + 50 * sum(c.values()) * texts // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * damping)) for t in terms if c[t])
            if score > 0:
                scored.append((-score, d is not None, d, score))
        rows += [(item, rank + 1, d, score) for rank, (_, _, d, score) in enumerate(sorted(scored)[:k])]
    return rows


def ranked(spark, documents, items, k=50):
    found = search.rank_documents(spark.createDataFrame([(*d, "x") for d in documents], DOCUMENTS),
                                  spark.createDataFrame([(*i, "x") for i in items], ITEMS), run_dir(spark, "search"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return [tuple(r) for r in found.collect()]


def made_up(count, seed):
    """Texts made up of a small vocabulary, so that many scores tie."""
    words, draw = ["Rot", "blau", "grün", "x1", "ÉTÉ", "été", "and", "don't", "a-b", "漢字"], random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("k", [1, 5, 50])
def test_equals_plain_ranking(spark, k):
    documents = list(enumerate(made_up(400, 1)))
    documents += [(7, "rot blau"), (7, "rot blau"), (None, "rot rot"), (900, None), (901, ""), (902, "x1 " * 30_000)]
    items = list(enumerate(made_up(30, 2))) + [(3, "blau"), (None, "Rot été"), (50, None), (51, "unheard"), (52, "?!")]
    assert Counter(ranked(spark, documents, items, k)) == Counter(plain_ranking(documents, items, k))


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ITEMS", 4)
    documents, items = list(enumerate(made_up(60, 3))), list(enumerate(made_up(20, 4)))
    assert Counter(ranked(spark, documents, items, 3)) == Counter(plain_ranking(documents, items, 3))


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "rot")]) == ranked(spark, [(1, "rot")], []) == ranked(spark, [(1, "")], [(1, "rot")]) == []


def test_job_equals_plain_ranking(spark, data_root):
    source = f"{data_root}/sf0.001"
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{source}/{t}.parquet").select(i, "text").collect()]
                        for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert Counter(map(tuple, jobs.ranked_documents(spark, source).collect())) == Counter(plain_ranking(documents, items, 50))
