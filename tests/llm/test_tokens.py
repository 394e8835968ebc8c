"""Token ids, their compression, the token files and the totals kept of them."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.llm import rollups, tokenfile
from dugout.llm.grammar import compress, expand
from dugout.llm.tokenizer import Encoder
from dugout.session import run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Texts made up to hold what tokenizers treat in odd ways.
ODD = [None, "", " ", "it's we'll don’t 's 's", "Σας ΟΔΟΣ İstanbul ªº µ", "a\x1cb \x00 É\x7fa", "Å Å é éx ß ẞ", "1234 12ab,. ab,",
       "　a b", "a”, b ', 's.'t (don't) ×a÷ é×", "--'s a.'s,'re'", "x" * 5000, "<|endoftext|> is an ordinary text here"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(PATH)


def whole(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def encoded(encoder, texts, end=None):
    return [ids[a:b].tolist() for _, ids, bounds in encoder.encode(pa.array(texts, pa.string()), end)
            for a, b in zip(bounds[:-1], bounds[1:])]


def test_odd_texts_equal_the_whole_tokenizer(encoder):
    assert encoded(encoder, ODD) == [whole(encoder, t) for t in ODD]
    assert encoded(encoder, ODD[:-1], 1) == [whole(encoder, t) + [1] for t in ODD[:-1]]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("ab ',.!\n'sé")), max_size=30), max_size=6))
def test_any_text_equals_the_whole_tokenizer(encoder, texts):
    assert encoded(encoder, texts) == [whole(encoder, t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=400), st.integers(0, 400), st.integers(0, 400))
def test_grammar_round_trip_and_random_access(ids, start, stop):
    grammar = compress(np.array(ids, np.uint32), first=6, least=2)
    assert expand(grammar).tolist() == ids
    assert expand(grammar, start, stop).tolist() == ids[start:stop]


def test_no_frequent_pair_is_left():
    """A long passage that repeats becomes one symbol; other ids are random."""
    rnd = np.random.default_rng(5)
    passage = rnd.integers(0, 40_000, 300)
    ids = np.concatenate([x for _ in range(64) for x in (passage, rnd.integers(0, 40_000, 5))]).astype(np.uint32)
    grammar = compress(ids, first=40_000)
    assert expand(grammar).tolist() == ids.tolist()
    pairs = grammar.symbols[:-1].astype(np.uint64) << np.uint64(32) | grammar.symbols[1:]
    assert np.unique(pairs, return_counts=True)[1].max() < 16 and grammar.lengths.max() == 300


def test_files_round_trip(spark, encoder, monkeypatch):
    rows = [(7 * k % 40, t, "x") for k, t in enumerate(ODD * 3)]
    path = f"{run_dir(spark, 'test')}/files"
    monkeypatch.setattr(tokenfile, "SHARD_IDS", 50)
    tokenfile.write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, start string"), path, PATH, 1, 49_408)
    found = sorted(tokenfile.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    texts, at = dict(r[:2] for r in rows), 0
    for row in found:
        assert row.ids == whole(encoder, texts[row.doc_id]) + [1]
        assert (row.start, row.n_tokens) == (at, len(row.ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        at += row.n_tokens


def test_empty_table(spark):
    path = f"{run_dir(spark, 'test')}/files"
    tokenfile.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), path, PATH, 1, 49_408)
    assert tokenfile.read_tokens(spark, path).count() == 0


def test_totals_follow_inserts_deletes_and_revisions(spark, encoder):
    """Committing a batch again leaves the totals as they are."""
    schema = "doc_id bigint, source string, lang string, text string, tokens int"
    rows = [(1, "a", "en", "one two", 0), (2, "a", "en", "one two", 0), (3, None, "de", None, 0), (4, "b", None, "x, y", 0)]
    counts = rollups.count_tokens(spark.createDataFrame(rows, schema), PATH, "v1")
    changed = rollups.count_tokens(spark.createDataFrame([(4, "b", None, "x", 0)], schema), PATH, "v1")
    ledger = run_dir(spark, "ledger")
    for _ in range(2):
        rollups.commit(rollups.inserts(counts), ledger, "load")
        rollups.commit(rollups.deletes(rollups.repeated(counts, f"{ledger}-first")), ledger, "copies")
        rollups.commit(rollups.revisions(counts.where("doc_id = 4"), changed), ledger, "revised")
        found = {(r.source, r.lang): (r.documents, r.tokens) for r in rollups.totals(spark, ledger).collect()}
        size = lambda t: len(whole(encoder, t))
        assert found == {("a", "en"): (1, size("one two")), (None, "de"): (1, 0), ("b", None): (1, size("x"))}
