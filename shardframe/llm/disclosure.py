"""Personal data, and terms that give it away, found with Spark SQL functions alone.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The words around each
value are its contexts. Over all contexts of the corpus, the pointwise mutual information of a
term and a value tells how much of the value's information the term reveals. Terms above the
threshold are protected too, wherever the value's documents use them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardframe.llm.batches import set_aside, stored

#: What each kind looks like. A possessive run and the look-behind keep long runs of letters or
#: digits linear; they change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no valid match of the kind, so most texts skip the costly pattern.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters of context on either side of a value.
REACH = 80
_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


_VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"),
    "card": _is_card,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}
_SPANS = "array<struct<start:bigint,end:bigint,kind:string,value:string>>"


def _sums_before(lengths: Column) -> Column:
    """For each length the sum of those before it; blocks keep long arrays from being copied often."""
    empty = F.array().cast("array<bigint>")

    def block(lengths: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), empty.alias("out"))
        return F.aggregate(lengths, start, lambda a, n: F.struct((a["at"] + n).alias("at"), F.concat(a["out"], F.array(a["at"])).alias("out")), lambda a: a["out"])

    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda a, n: a + n)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")), lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<array<bigint>>").alias("out"))
    return F.aggregate(blocks, start, lambda a, b: F.struct((a["at"] + total(b)).alias("at"), F.concat(a["out"], F.array(block(b, a["at"]))).alias("out")), lambda a: F.flatten(a["out"]))


def _located(parts: Column, values: Column, kind: str) -> Column:
    """Spans of ``values``, given the ``parts`` of the text between them."""
    gaps = F.slice(parts, 1, F.size(values))
    before = _sums_before(F.zip_with(gaps, values, lambda p, v: (F.length(p) + F.length(v)).cast("long")))
    starts = F.zip_with(before, gaps, lambda b, p: b + F.length(p))
    spans = F.zip_with(starts, values, lambda s, v: F.struct(s.alias("start"), (s + F.length(v)).alias("end"), F.lit(kind).alias("kind"), v.alias("value")))
    return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(_SPANS))


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _VALID[kind](s["value"]))


def count_of(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def with_base_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base``: all valid spans by start, then kind in the order of PATTERNS.

    A span has start, end (exclusive, in characters), kind and value. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents
    for kind, pattern in PATTERNS.items():
        likely = text.contains("@") if kind == "email" else text.rlike(_HINTS[kind])
        found = found.withColumn(f"_{kind}", F.when(likely, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))
    for kind, pattern in PATTERNS.items():
        values = F.col(f"_{kind}")
        spans = _valid(_located(F.split(text, pattern, -1), values, kind), kind)
        found = found.withColumn(f"_{kind}", F.when(F.size(values) > 0, spans).otherwise(F.array().cast(_SPANS)))
    ranks = F.create_map(*(F.lit(x) for i, kind in enumerate(PATTERNS) for x in (kind, i)))
    keyed = F.transform(F.concat(*(f"_{kind}" for kind in PATTERNS)), lambda s: F.struct(s["start"].alias("at"), ranks[s["kind"]].alias("rank"), s.alias("span")))
    ordered = F.transform(F.array_sort(keyed), lambda s: s["span"])
    return found.withColumn("base", ordered).drop(*(f"_{kind}" for kind in PATTERNS))


def revealing_terms(found: DataFrame, share: float = 0.7, contexts: int = 3) -> DataFrame:
    """Terms that reveal a protected value: value, terms.

    ``found`` has text and base. A term counts if PMI(term, value) reaches ``share`` of the
    value's information -log p(value), and if it stands next to different words in at least
    ``contexts`` places. Every such place counts once, so copies of a passage are no evidence for
    a term or against it. Terms are words of three letters or more in lower case.
    """
    near = found.select("text", F.explode("base").alias("s")).select(
        F.lower("s.value").alias("value"),
        F.substring("text", F.greatest(F.lit(1), F.col("s.start") - REACH + 1).cast("int"), F.least(F.col("s.start"), F.lit(REACH)).cast("int")).alias("left"),
        F.substring("text", F.col("s.end").cast("int") + 1, F.lit(REACH)).alias("right"),
    )
    # The outermost word on either side may be cut off.
    words = F.split(F.lower(F.concat(F.regexp_replace("left", r"\A\S*", ""), F.lit(" "), F.regexp_replace("right", r"\S*\z", ""))), r"[^\p{L}]+", -1)
    pairs = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.struct(F.element_at("words", i).alias("term"), F.xxhash64(F.try_element_at("words", i + 1), F.when(i > 1, F.try_element_at("words", F.greatest(i - 1, F.lit(1))))).alias("beside")))
    seen = near.select("value", words.alias("words")).select("value", F.explode(pairs).alias("p")).select("value", "p.*").filter(F.length("term") >= 3)
    counted = seen.distinct().groupBy("value", "term").agg(F.count("*").alias("places"))
    both = stored(counted, "contexts")
    terms = both.groupBy("term").agg(F.sum("places").alias("of_term"))
    values = both.groupBy("value").agg(F.sum("places").alias("of_value"))
    total = values.agg(F.sum("of_value").alias("total"))
    often = both.filter(F.col("places") >= contexts)
    known = F.log(F.col("total") / F.col("of_value"))
    shared = F.log(F.col("total") * F.col("places") / (F.col("of_term") * F.col("of_value")))
    told = often.join(terms, "term").join(values, "value").join(F.broadcast(total)).filter((known > 0) & (shared >= share * known))
    return told.groupBy("value").agg(F.collect_set("term").alias("terms"))


def sanitised(documents: DataFrame, share: float = 0.7, contexts: int = 3) -> DataFrame:
    """``documents`` with base, spans (base and revealing terms) and clean.

    clean is the text with every span generalised to its kind in brackets; overlapping spans
    become one. Terms have the kind ``term`` and are found in any case, as whole words, in all
    documents that hold their value. Texts without spans stay as they are; a null text has no
    spans and stays null. Rows that agree in id and text are treated alike. Existing columns of
    these names are replaced.
    """
    rows, named_back = set_aside(documents.drop("base", "spans", "clean"), "_key", "_doc", "_told", "_terms", *(f"_{kind}" for kind in PATTERNS))
    found = with_base_spans(rows).withColumn("_key", F.xxhash64("text"))
    told = revealing_terms(found, share, contexts)
    held = found.select("doc_id", "_key", F.explode("base").alias("s")).select("doc_id", "_key", F.lower("s.value").alias("value")).distinct()
    terms = held.join(told, "value").groupBy(F.col("doc_id").alias("_doc"), F.col("_key").alias("_told")).agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("_terms"))
    joined = found.join(terms, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_told")), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    values = F.regexp_extract_all("text", pattern, F.lit(0))
    extra = F.when(F.col("_terms").isNull(), F.array().cast(_SPANS)).otherwise(_located(F.split("text", pattern, -1), values, "term"))
    spans = F.when(F.col("_terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", extra)))
    with_spans = joined.withColumn("spans", spans)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def replace(a: Column, s: Column) -> Column:
        between = F.substring("text", a["at"].cast("int") + 1, F.greatest(s["start"] - a["at"], F.lit(0)).cast("int"))
        tag = F.when(s["start"] >= a["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["out"], between, tag).alias("out"))

    clean = F.aggregate("spans", start, replace, lambda a: F.concat(a["out"], F.substring("text", a["at"].cast("int") + 1, F.length("text"))))
    return named_back(with_spans.withColumn("clean", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("_key", "_doc", "_told", "_terms"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
