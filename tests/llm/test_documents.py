"""Quality, benchmark leaks, mixing and private data on small rows made up here."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dugout.llm import decontaminate, jobs, mixing, private, quality
from dugout.session import run_dir

DOCS = "doc_id bigint, text string, source string"


def test_quality_separates_held_out_rows(spark):
    """Prose against repeated and symbol-ridden words; half of the labels are held out."""
    rnd = random.Random(1)
    words = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "or")]
    good = lambda: " ".join(rnd.choices(words, [1 / (k + 1) for k in range(len(words))], k=900)) + "."
    bad = lambda: rnd.choice([" ".join([rnd.choice(words)] * 900), "%%% ".join(rnd.choices(words, k=900))])
    rows = [(k, good() if k % 4 else bad(), "a") for k in range(400)] + [(1000, None, None), (1001, "", "b")]
    labelled = spark.createDataFrame([(k,) for k in range(0, 400, 2) if k % 4], "doc_id bigint")
    found = quality.resample(quality.importance(spark.createDataFrame(rows, DOCS), labelled))
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert kept[1000] and kept[1001]
    assert all(kept[k] == bool(k % 4) for k in range(400))


def test_quality_without_labels_or_documents_keeps_all(spark):
    labels = spark.createDataFrame([], "doc_id bigint")
    found = quality.resample(quality.importance(spark.createDataFrame([(1, "a b", "x")], DOCS), labels)).collect()
    assert [(r.doc_id, r.log_weight, r.kept) for r in found] == [(1, 0.0, True)]
    assert quality.resample(quality.importance(spark.createDataFrame([], DOCS), labels)).count() == 0


def test_long_texts_are_kept_like_short_ones(spark):
    """Two invented languages, one of them rarer among the labelled texts than among all."""
    rnd = random.Random(4)
    words = [[a + b for a in "bcdfglmnprst" for b in ends] for ends in (("a", "en", "or"), ("i", "um", "ek"))]
    rows = [(k, " ".join(rnd.choices(words[k % 2], k=(30, 300, 3000)[k % 3])), "a") for k in range(300)]
    rows += [(1000 + k, "%%% ".join(rnd.choices(words[k % 2], k=300)), "a") for k in range(20)]
    good = spark.createDataFrame([(k,) for k in range(300) if k % 10 not in (7, 9)], "doc_id bigint")
    found = quality.resample(quality.importance(spark.createDataFrame(rows, DOCS), good)).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(300))


def test_toxic_texts_are_not_kept(spark):
    """Invented prose, toxic where two made-up insults stand in it; half of the labels are held out."""
    rnd = random.Random(2)
    words = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "or")]
    text = lambda k: " ".join(rnd.choices(words, k=200) + ["zounderkite", "gnashgab"] * (k % 5 == 0))
    rows = [(k, text(k), "a") for k in range(400)]
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(0, 400, 2)], "doc_id bigint, quality int, toxic int")
    found = quality.resample(quality.importance(spark.createDataFrame(rows, DOCS), labels.where(quality.GOOD), labels))
    found = found.collect()
    assert {r.doc_id for r in found if r.toxic_weight > 0} == set(range(0, 400, 5))
    assert not any(r.kept for r in found if r.doc_id % 5 == 0)


@pytest.mark.parametrize("k", [0, 1, 2, 50, 99, 100, 200])
def test_kth_greatest(spark, k):
    values = [((7 * i) % 40) / 3 for i in range(100)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert quality.kth_greatest(rows, "x", k, bins=4) == (sorted(values, reverse=True)[min(k, 100) - 1] if k else None)


ITEM = "A train leaves Berlin at 9 and covers 120 km before noon. How fast did the driver called Anna go on average?"


def leaks(spark, texts, items=(ITEM,)):
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {(r.doc_id, r.item_id): r.verbatim for r in decontaminate.contaminated(documents, benchmark).collect()}


def test_leaks_whole_changed_and_absent(spark):
    changed = ITEM.replace("Berlin", "Paris").replace("120", "75").replace("km", "miles").replace("Anna", "Tom")
    half = " ".join(ITEM.split()[:6])
    found = leaks(spark, [f"Some text before. {ITEM} And after.", f"before {changed} after", half, None, "", "Other words entirely, as it is."])
    assert found == {(0, 0): True, (1, 0): False}


def test_leaks_need_consistent_values(spark):
    """Where the item says one number twice, a copy has to as well."""
    item = "take 5 apples from the basket and put them down then take 5 apples from the basket and count again"
    same, mixed = item.replace("5", "8"), item.replace("5", "8", 1)
    assert leaks(spark, [same, mixed], [item, None, ""]) == {(0, 0): False}


APPLES = "Alice has 5 apples and buys 3 more. Alice gives 2 apples to Bob. How many apples does Alice have?"
DENSE = "Tom paid Anna 5 dollars and Bob 3 euros for 2 kg of rice."
CAPITAL = "What is the capital of France?"


def test_leaks_with_other_names_few_plain_words_or_a_word_more(spark):
    """Questions made up for the test, inside longer texts."""
    around = "The weather was fine. {} Then it rained for days, as people there remember."
    longer = ITEM.split()
    longer = " ".join([*longer[:len(longer) // 2], "really", *longer[len(longer) // 2:]])
    texts = [APPLES.replace("Alice", "Emma"), DENSE, CAPITAL, longer, "The capital of France is old.", "Tom paid Anna and left."]
    found = leaks(spark, [around.format(t) for t in texts], [APPLES, DENSE, CAPITAL, ITEM])
    assert found == {(0, 0): False, (1, 1): True, (2, 2): True, (3, 3): True}


def test_every_verbatim_copy_is_found_and_nothing_else(spark):
    """Invented texts, some with an item inside, against a plain search for the items."""
    rnd = random.Random(6)
    words = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")] + ["Anna", "Bob", "12", "7", "km"]
    text = lambda size: " ".join(rnd.choices(words, k=size)).capitalize() + "."
    items = [text(rnd.choice([5, 7, 9, 15, 40])) for _ in range(60)]
    documents = [f"{text(30)} {'Loose' if k % 2 else ''} {rnd.choice(items) if k % 3 else ''} {text(20)}" for k in range(300)]
    documents += documents[:20]
    expected = {(d, i) for d, document in enumerate(documents) for i, item in enumerate(items) if item in document}
    found = leaks(spark, documents, items)
    assert set(found) == expected and all(found.values())


def test_leaks_of_empty_tables(spark):
    assert leaks(spark, []) == {}
    assert leaks(spark, ["any text"], []) == {}


def test_cycle_stays_within_one_block(spark):
    units = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3), ("d", 6)], "source string, units int")
    order = [r.source for r in mixing.cycle(units).orderBy("slot").collect()]
    assert len(order) == 17
    for at in range(1, 18):
        for source, share in (("a", 7), ("b", 1), ("c", 3), ("d", 6)):
            assert abs(order[:at].count(source) - share * at / 17) < 1


def test_mix_places_every_document_once(spark):
    rows = [(k, "x" * (k % 50), "hot" if k % 2 else f"s{k % 10}") for k in range(2000)] + [(None, None, None), (3, "again", "hot")]
    documents = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(documents, mixing.capped_units(documents), run_dir(spark, "test"), block_chars=100).toPandas()
    assert sorted(found.doc_id.fillna(-1)) == sorted(-1 if r[0] is None else r[0] for r in rows)
    assert found.slot.notna().all() and found.groupby("slot").source.nunique().max() == 1
    mixed = found[found.mixed].groupby("source").size()
    assert mixed["hot"] < 800 and (mixed.drop(["hot", ""], errors="ignore") > 190).all()
    empty = spark.createDataFrame([], DOCS)
    assert mixing.mix(empty, mixing.capped_units(empty), run_dir(spark, "test")).count() == 0


def test_mixing_stage_keeps_every_document_and_interleaves(spark):
    rows = [(k, "x" * 4000, "hot" if k < 900 else "rare") for k in range(1000)] + [(None, None, None), (3, "again", "hot")]
    found = [tuple(r) for r in corpus_pipeline.mixed_documents(spark, spark.createDataFrame(rows, DOCS), "").collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)
    for at in range(100, 1001, 100):
        assert abs(sum(r[2] == "rare" for r in found[:at]) - at / 10) <= 10


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (form, valid) in enumerate(forms)
                  for m in re.finditer(form, text) if valid(m[0]))


def test_base_spans_equal_plain_search(spark):
    """Invented data of each kind, whole and broken, glued together at random."""
    rnd = random.Random(3)
    parts = ["a@b.com", "_x@y.org", "@", ".", " ", "é𝄞", "1.2.3.4", "001.2.3.256", "4111 1111 1111 1111", "4111-1111-1111-1112", "9",
             "+1 (555) 010-9999", "+49", "--", "x", ",", "5.6", "+"]
    texts = ["", "a" * 50_000, "1" * 50_000, "+1" + " " * 50_000, "a@" * 20_000] + [
        "".join(rnd.choices(parts, k=rnd.randint(1, 14))) for _ in range(1500)]
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", private.base_spans(F.col("text")).alias("spans")).collect()
    for row in found:
        assert [(s.start, s.kind, s.end) for s in row.spans] == plain_spans(texts[row.id]), texts[row.id][:200]


def test_a_million_numbers_take_seconds(spark):
    """One made-up table of figures, with a card number every thousand rows."""
    text = "".join(f"{k},{'4111 1111 1111 1111,' if k % 1000 == 0 else ''}" for k in range(1_000_000))
    started = time.monotonic()
    spans = spark.createDataFrame([(text,)], "text string").select(private.base_spans(F.col("text")).alias("spans")).first().spans
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("4111 1111 1111 1111", text)]
    assert time.monotonic() - started < 60


def test_short_distant_and_telling_terms(spark):
    """Kim, far from the invented address, stands with it always and Lee nearly always."""
    filler = "and so it went on that day as on any other day in the town " * 5
    rows = [(k, f"{a} Kim {b} Lee {c} {filler} write to k@example.com", "x") for k, (a, b, c) in enumerate(
        zip(["ask", "for", "with", "by", "from"], ["then", "or", "met", "saw", "not"], ["here", "now", "too", "once", "there"]))]
    rows += [(10 + k, f"{filler} page {k}", "x") for k in range(200)] + [(500, "see Lee again", "x"), (0, rows[0][1], "x")]
    documents = spark.createDataFrame(rows, DOCS)
    clean = private.redact(documents, private.find_private(documents, run_dir(spark, "test"))).collect()
    clean = {r.doc_id: r.text for r in clean}
    assert clean[0] == f"ask  then [term] here {filler} write to [email]" and clean[500] == "see Lee again"


def test_private_columns(spark, data_root):
    """The job's counts and digests, worked out from a plain search."""
    source = f"{data_root}/sf0.001"
    texts = dict(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect())
    for r in jobs.private_spans(spark, source).collect():
        plain = plain_spans(texts[r.doc_id] or "")
        base = ",".join(f"{private.KINDS[kind]}:{start}:{end}" for start, kind, end in plain)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in plain) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if s.split(":")[0] in private.KINDS[:4]) == base


def test_terms_that_tell_an_entity_are_found_with_it_only(spark):
    """An invented address beside the same rare name in different passages."""
    near = ["ask {} zorblax today", "letter from zorblax at {} again", "zorblax wrote: {} is new", "reach zorblax under {} soon"]
    rows = [(k, t.format("z@example.com"), "x") for k, t in enumerate(near)]
    rows += [(10 + k, f"today a letter was wrote again soon from page {k}", "x") for k in range(60)]
    rows += [(100, "zorblax alone", "x"), (101, None, "x"), (102, "one b@example.com", "x")]
    documents = spark.createDataFrame(rows, DOCS)
    found = private.find_private(documents, run_dir(spark, "test"))
    clean = {r.doc_id: r.text for r in private.redact(documents, found).collect()}
    assert clean[0] == "ask [email] [term] today"
    assert clean[1] == "letter from [term] at [email] again"
    assert clean[100] == "zorblax alone" and clean[101] == "" and clean[102] == "one [email]"
    assert all(clean[10 + k] == rows[4 + k][1] for k in range(60))
    assert private.find_private(spark.createDataFrame([], DOCS), run_dir(spark, "test")).count() == 0
