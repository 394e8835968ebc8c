"""Byte-level BPE against the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dugout.llm import bytepair, jobs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Texts made up to hold what tokenizers treat in odd ways.
ODD = [None, "", " ", "  a  b ", "it's we'll DON'T 's's", "a\n\n b\t\tc\x1c\x85d", "<|endoftext|>x <|endoftext|><|endoftext|>", "<|endoftext",
       "aaaaaaa aaaa", "ab" * 20_000, "é" * 999 + "🙂👍🏽", "漢字 かな 한글 ١٢٣ ½²Ⅷ", "퟿\U0003d000 a\U00010940b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def encoded(texts):
    return [ids[a:b].tolist() for ids, bounds in bytepair.codec(PATH).encode(texts) for a, b in zip(bounds[:-1], bounds[1:])]


def plain(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_odd_texts(library):
    assert encoded(ODD) == [plain(library, t) for t in ODD]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'ste.1")), max_size=30), max_size=20))
def test_any_texts(texts):
    library = Tokenizer.from_file(PATH)
    assert encoded(texts) == [plain(library, t) for t in texts]


def test_words_are_cut_alike_for_every_settled_character(library):
    for character in (chr(c) for block in bytepair.SETTLED for c in block):
        text = f"a{character}1{character}! {character} b {character}{character}c"
        spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert bytepair.WORD.findall(text) == [text[a:b] for a, b in spans], hex(ord(character))


def test_any_ids_decode_as_in_the_library(library):
    ids = np.random.default_rng(1).integers(0, 50_400, 3_000)
    texts = bytepair.codec(PATH).decode(ids, np.arange(0, 3_001, 3))
    assert list(texts) == [library.decode(ids[k:k + 3].tolist(), skip_special_tokens=False) for k in range(0, 3_000, 3)]


def test_words_are_learned_in_parts_and_anew(library, monkeypatch):
    monkeypatch.setattr(bytepair, "KEPT_WORDS", 3)
    monkeypatch.setattr(bytepair, "LEARNED_BYTES", 5)
    assert encoded(["one two three four"]) + encoded(["four five"]) == [plain(library, "one two three four"), plain(library, "four five")]


def test_frames(spark, library):
    rows = [(k if k else None, text, "x") for k, text in enumerate(ODD)] + [(5, "again", "x"), (5, "again", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    ids = bytepair.encode(documents, PATH)
    decoded = {(r.doc_id, tuple(r.ids), r.text) for r in bytepair.decode(ids, PATH).collect()}
    assert decoded == {(d, tuple(plain(library, t)), t or "") for d, t, _ in rows}
    assert ids.count() == len(rows)
    assert bytepair.decode(bytepair.encode(documents.limit(0), PATH), PATH).count() == 0


def test_job(spark, library, data_root):
    source = f"{data_root}/sf0.001"
    texts = dict(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = jobs.encoded_texts(spark, source).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = plain(library, texts[r.doc_id])
        assert r[1:] == (len(ids), digest(",".join(map(str, ids))), digest(texts[r.doc_id] or ""))
