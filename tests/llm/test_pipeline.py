"""All stages of the corpus pipeline over small tables made up here."""

import random

import pytest

import corpus_pipeline
from dugout.session import run_dir

WORDS = [a + b + c for a in "bcdfglmnprst" for b in ("a", "en", "or", "ist") for c in ("", "ka", "mo")]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def store(spark, documents, labels, items):
    folder = run_dir(spark, "test-corpus")
    tables = {"documents": (documents, DOCUMENTS), "labels": (labels, "doc_id bigint, quality int, toxic int"),
              "benchmark": (items, "item_id bigint, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def row(key, text, source):
    return key, text, "en", source, len(text or "")


def test_stages_drop_what_they_name_and_files_follow_the_mix(spark):
    rnd = random.Random(8)
    prose = lambda size=120: " ".join(rnd.choices(WORDS, k=size))
    item = prose(30)
    texts = {k: prose() for k in range(400)}
    texts[390] = texts[5]
    texts[391] = texts[6] + " more"
    texts[392] = f"{prose(40)} {item} {prose(40)}"
    texts[393] = "%%% ".join(rnd.choices(WORDS, k=300))
    bad = {k: "%%% ".join(rnd.choices(WORDS, k=300)) for k in range(500, 540)}
    documents = [row(k, t, "hot" if k % 4 else "rare") for k, t in (texts | bad).items()]
    documents += [row(1000, None, None), row(1001, "", "rare"), row(None, prose(), "hot"), documents[7]]
    labels = [(k, 1, 0) for k in range(0, 380, 2)] + [(k, 0, 0) for k in range(500, 540, 2)] + [(None, None, None)]
    folder = store(spark, documents, labels, [(1, item), (2, None)])

    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    expected = set(range(390)) | set(range(394, 400)) | {1000, 1001, None}
    assert {r.doc_id for r in found} == expected
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
    rare = [r.doc_id is not None and r.doc_id % 4 == 0 for r in found]
    assert [r.doc_id for r in found] != sorted((r.doc_id for r in found), key=lambda i: -1 if i is None else i)
    assert 10 <= sum(rare[:len(rare) // 2]) <= len(rare) // 4


@pytest.mark.parametrize("documents", [[], [row(1, "one two", "a")]])
def test_empty_tables(spark, documents):
    found = corpus_pipeline.run(spark, store(spark, documents, [], [])).collect()
    assert [r.doc_id for r in found] == [r[0] for r in documents]
