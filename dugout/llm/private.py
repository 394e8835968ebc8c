"""Personal data, and the terms that give it away.

Emails, IP addresses, card and phone numbers are found by their forms. A term
that stands in several documents with one of them, and rarely elsewhere,
still tells a reader whose it was once it is blacked out. How much it tells is its
pointwise mutual information with the entity, as a share of the entity's own
information content, estimated over the whole corpus. In documents that hold
the entity, terms above one threshold are generalised and those above a higher one
removed.

Everything here is DataFrame expressions. The forms are written so that each
text is read once however long its words are, which needs possessive
quantifiers and look-behinds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A ``term`` is generalised, a ``secret`` is one that tells so much that it is removed.
KINDS = ["email", "ip", "card", "phone", "term", "secret"]
TERM, SECRET = 4, 5
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a form to be looked for at all.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"
#: Matches are added up in blocks of so many, so that no list grows by copying itself for each.
BLOCK = 256


def _valid_span(kind: str) -> Callable[[Column], Column]:
    """The test that a match of a form must pass."""
    digits = lambda s: F.regexp_replace(s["value"], r"[^0-9]", "")
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.rlike(s["value"], F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(10, 15),
    }[kind]


def _located(text: Column, pattern: Column, kind: int, valid: Callable[[Column], Column] = lambda s: F.lit(True)) -> Column:
    """All valid matches with their positions: those of the pieces between them, added up."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, F.lit(-1))
    none, start = F.array().cast(_SPANS), F.lit(0).cast("bigint")

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("value"))
        spans = F.when(valid(span), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.aggregate(F.array(own), state, lambda s, o: F.struct(
            o["at"].alias("at"), F.concat(s["blocks"], F.array(o["spans"])).alias("blocks")))

    pairs = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)),
                       lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    blocks = F.aggregate(F.array(pairs), F.array().cast("array<array<struct<match:string,gap:string>>>"), lambda _, p: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(p) / BLOCK).cast("int")), lambda k: F.slice(p, k * BLOCK + 1, F.lit(BLOCK))))
    empty = F.struct(start.alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
    return F.aggregate(blocks, empty, add_block, lambda state: F.flatten(state["blocks"]))


def base_spans(text: Column) -> Column:
    """Spans of all emails, IP addresses, cards and phones, by start, then kind."""
    none = F.array().cast(_SPANS)
    found = []
    for k, kind in enumerate(FORMS):
        spans = _located(text, F.lit(FORMS[kind]), k, _valid_span(kind))
        found.append(F.when(F.rlike(text, F.lit(_HINTS[kind])), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def find_private(documents: DataFrame, work_dir: str, least_contexts: int = 3, generalise: float = 0.8,
                 remove: float = 0.95) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` for every document: structs of
    ``start``, ``kind`` (an index into KINDS), ``end`` (exclusive) and ``value``,
    positions in code points. A null text has no spans.

    A term is a word of any length anywhere in a document with an entity. It is marked if the share of the
    entity's information that it tells reaches ``generalise``, and as a secret from ``remove``. It
    counts only if it stands between at least ``least_contexts`` different pairs of words in documents that hold
    the entity, so copies of one passage prove nothing. Rows that repeat count once and each get
    their spans."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    entities = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    path = f"{work_dir}/entities"
    (texts.withColumn("spans", base_spans(F.col("text")))
     .select("doc_id", "text_hash", "spans", entities.alias("entities"), F.when(F.size("spans") > 0, F.col("text")).alias("text"))
     .write.mode("overwrite").parquet(path))
    base = spark.read.parquet(path)
    key = ["doc_id", "text_hash"]

    # An entity of fewer documents can't meet a term in enough of them.
    mentions = base.select(*key, F.explode("entities").alias("entity")).distinct()
    holders = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= least_contexts)
    total, most = float(max(base.count(), 2)), holders.agg(F.max("holders")).first()[0] or 0
    spread = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    # A more widespread term can't tell enough of any entity, even if it stands in all its documents.
    spread = spread.where(F.col("texts") <= total ** (1 - generalise) * most ** generalise * (1 + 1e-9))
    mentions = mentions.join(holders, "entity").select(*key, "entity")
    held = base.where("text is not null").join(mentions.select(*key).distinct(), key, "left_semi").dropDuplicates(key)
    terms = held.select(*key, F.inline(_terms_between(F.col("text")))).join(spread.select("term"), "term", "left_semi")
    near = (terms.join(mentions, key).groupBy("entity", "term")
            .agg(F.count_distinct("between").alias("contexts"), F.count_distinct(*key).alias("both"))
            .where(F.col("contexts") >= least_contexts))
    content = F.log(F.lit(total) / F.col("holders"))
    told = F.log(F.col("both") * total / (F.col("texts") * F.col("holders"))) / content
    telling = (near.join(spread, "term").join(holders, "entity").where((content > 0) & (told >= generalise))
               .select("entity", "term", F.when(told >= remove, SECRET).otherwise(TERM).alias("kind")))

    marked = mentions.join(telling, "entity").groupBy(*key, "term").agg(F.max("kind").alias("kind"))
    marked = marked.groupBy(*key).agg(*(F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("term")))).alias(KINDS[k])
                                        for k in (TERM, SECRET)))
    none = F.array().cast(_SPANS)
    found = [F.when(F.size(KINDS[k]) > 0, _located(F.col("text"), F.concat(
        F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(KINDS[k], "|"), F.lit(r")(?!\p{L})")), k)).otherwise(none) for k in (TERM, SECRET)]
    extra = held.join(marked, key).select(*key, F.concat(*found).alias("extra"))
    return base.join(extra, key, "left").select(
        *key, F.array_sort(F.concat("spans", F.coalesce("extra", none))).alias("spans"))


def _terms_between(text: Column) -> Column:
    """All words in lower case, each with the words on both sides of it."""
    words = F.split(F.lower(text), r"[^\p{L}]+")
    # Zipped, not looked up by place: a lambda would split the text anew for each word.
    around = F.zip_with(F.concat(F.array(F.lit("")), words), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    beside = F.zip_with(words, around, lambda w, b: F.struct(w.alias("term"), b.alias("between")))
    return F.filter(beside, lambda t: t["term"] != "")


def _terms(text: Column) -> Column:
    """Distinct words in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != ""))


def redact(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span replaced by its kind in brackets, and
    secrets by nothing; of spans that overlap, the first one's replacement stands for all."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    names = F.array(*map(F.lit, KINDS))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"].cast("int") + 1, F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        mark = F.when(span["start"] >= state["at"], F.concat(gap, F.when(
            span["kind"] != SECRET, F.concat(F.lit("["), F.get(names, span["kind"]), F.lit("]"))).otherwise(""))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], mark).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"].cast("int") + 1, F.length("text")))
    return (texts.join(found.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"], "left")
            .select("doc_id", F.when(F.size("spans") > 0, F.aggregate("spans", start, replace, rest))
                    .otherwise(F.col("text")).alias("text")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
