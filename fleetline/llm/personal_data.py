"""Finding and removing personal data, and the words that give it away.

Addresses and numbers are found by their form.  A protected value can also be
recognised by the company it keeps: a term that hardly occurs without it
discloses it even where the value itself is gone.  How much a term discloses
is the information it carries about the value (pointwise mutual information,
estimated from co-occurrence over the whole corpus) as a share of all the
information the value has.  Terms above a first threshold are generalised to
their kind, above a second one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import read_table, written

#: Form of each kind of value.  Lookbehinds and possessive repeats only spare the
#: search hopeless starts inside long runs; \\G is the end of the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"
#: A word of letters between white space, perhaps with punctuation behind it.
TERM_END = r"(?=[.,;:!?]*(?:\s|$))"
TERM = r"(?<!\S)\p{L}{3,}" + TERM_END
#: Characters on each side of a value that are its surroundings.
CONTEXT = 80
#: The most candidate terms that every task gets; more are joined by a shuffle.
SENT = 500_000
SPANS = "array<struct<start:int,end:int,value:string>>"


def personal_spans(docs: DataFrame, generalise: float = 0.75, remove: float = 0.9, contexts: int = 3) -> DataFrame:
    """Where each text holds personal data, or terms that disclose it.

    Takes ``doc_id`` and ``text``; returns a row for every row with ``doc_id``,
    ``spans`` (structs of ``start``, ``kind`` and ``end`` in characters, end
    exclusive, in order) and ``text_key``.  Kinds are email, ip, card and
    phone; ``general`` marks terms to replace by a word for their kind and
    ``term`` those to remove.  A term counts for a value that stands in
    ``contexts`` different surroundings in texts with the term, and equal texts
    count once, so copies of one text prove nothing.

    Null and empty texts have no spans.  Repeated rows have equal results.
    """
    found = written(_found(docs), "personal-data")
    terms = _disclosing(docs, found, generalise, remove, contexts)
    # A term that is to be removed for one value is removed everywhere.
    kinds = written(terms.groupBy("term").agg(F.max_by("kind", F.col("kind") == "term").alias("kind")), "disclosing-terms")
    extra = _places(docs, kinds)
    joined = found.join(extra, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")), "left")
    both = F.concat("spans", F.coalesce("extra", F.array().cast("array<struct<start:int,kind:string,end:int>>")))
    return joined.select("doc_id", "text_key", both.alias("spans"))


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and disclosing terms generalised or removed."""
    spans = personal_spans(docs, **thresholds).where("size(spans) > 0").select(
        "text_key", F.col("doc_id").alias("span_id"), "spans").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _text_key().alias("key"))
    joined = rows.join(spans, (F.col("key") == F.col("text_key")) & F.col("doc.doc_id").eqNullSafe(F.col("span_id")), "left")
    text, order = F.col("doc.text"), F.array_sort("spans")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    label = lambda span: (F.when(span.kind == "term", "").when(span.kind == "general", "[WORD]")
                          .otherwise(F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))))
    step = lambda done, span: F.when(span.start < done.at, done).otherwise(F.struct(
        span.end.alias("at"),
        F.concat(done.text, F.substring(text, done.at + 1, span.start - done.at), label(span)).alias("text")))
    clean = F.aggregate(order, start, step, lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text))))
    return joined.select(*[F.coalesce(clean, text).alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def personal_data_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Counts and positions of personal data in every one of the ``documents``.

    ``base_sha256`` is the digest of the spans found by form alone, written as
    kind:start:end; ``spans`` lists all of them.
    """
    kinds = list(PATTERNS)
    rows = personal_spans(read_table(spark, data_folder, "documents"))
    order = lambda span: F.struct(span.start.alias("start"), F.array_position(F.lit([*kinds, "general", "term"]), span.kind),
                                  span.kind.alias("kind"), span.end.alias("end"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    rows = rows.select("doc_id", F.array_sort(F.transform("spans", order)).alias("spans"))
    base = F.filter("spans", lambda x: x.kind.isin(kinds))

    def of(kind: str):
        return lambda x: x.kind == kind

    return rows.select(
        "doc_id", *[F.size(F.filter("spans", of(kind))).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _places(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Where the terms of ``kinds`` stand in any text: ``extra`` by ``key`` and ``id``."""
    rows = docs.select(F.col("doc_id").alias("id"), _text_key().alias("key"), "text")
    few = F.broadcast(kinds) if kinds.count() <= SENT else kinds
    marks = (rows.select("id", "key", F.explode(_terms(F.col("text"))).alias("term")).join(few, "term")
             .groupBy(F.col("id").alias("marked_id"), F.col("key").alias("marked_key"))
             .agg(F.collect_set(F.struct("term", "kind")).alias("marks")))
    marked = rows.join(marks, (F.col("key") == F.col("marked_key")) & F.col("id").eqNullSafe(F.col("marked_id")))
    words = F.array_join(F.transform("marks", lambda x: x.term), "|")
    marked = marked.select("id", "key", F.map_from_entries("marks").alias("kinds"), _matches(
        F.col("text"), F.concat(F.lit(r"(?iu)(?<!\S)(?:"), words, F.lit(")" + TERM_END))).alias("found"))
    spans = F.transform("found", lambda x: F.struct(x.start.alias("start"), F.get(F.map_values(F.map_filter(
        "kinds", lambda term, kind: term == F.lower(x.value))), F.lit(0)).alias("kind"), x.end.alias("end")))
    return marked.select("id", "key", F.filter(spans, lambda x: x.kind.isNotNull()).alias("extra")).dropDuplicates(["id", "key"])


def _matches(text: Column, pattern: str | Column) -> Column:
    """All matches of ``pattern`` with their place in characters, from the lengths of the texts between them."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value")), 1, F.size(found))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done.at + F.length(pair.gap)
        end = start + F.length(pair.value)
        return F.struct(end.alias("at"), F.concat(done.spans, F.array(
            F.struct(start.alias("start"), end.alias("end"), pair.value.alias("value")))).alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(pairs, none, add, lambda done: done.spans)).otherwise(
        F.array().cast(SPANS))


def _holds(kind: str):
    """A test whether a match of the kind's form is such a value."""
    def digits(x: Column) -> Column:
        return F.regexp_replace(x.value, "[^0-9]", "")

    def weight(digit: Column, i: Column) -> Column:
        digit = digit.cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    def luhn(x: Column) -> Column:
        places = F.regexp_extract_all(F.reverse(digits(x)), F.lit("[0-9]"), F.lit(0))
        return F.aggregate(F.transform(places, weight), F.lit(0), lambda a, b: a + b) % 10 == 0

    return {
        "email": lambda x: F.lit(True),
        "ip": lambda x: F.forall(F.split(x.value, r"\."), lambda part: F.regexp_like(part, F.lit(BYTE))),
        "card": luhn,
        "phone": lambda x: F.length(digits(x)).between(10, 15),
    }[kind]


def _found(docs: DataFrame) -> DataFrame:
    """The values found by form in each text, and the characters around each."""
    rows = docs.select("doc_id", _text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *[F.filter(_matches(F.col("text"), pattern), _holds(kind)).alias(kind)
                              for kind, pattern in PATTERNS.items()])

    def placed(kind: str):
        return lambda x: F.struct(x.start.alias("start"), F.lit(kind).alias("kind"), x.end.alias("end"))

    spans = F.concat(*[F.transform(kind, placed(kind)) for kind in PATTERNS])

    def context(x: Column) -> Column:
        left = F.greatest(x.start - CONTEXT, F.lit(0))
        text = F.concat(F.substring(F.col("text"), left + 1, x.start - left), F.repeat(F.lit("@"), x.end - x.start),
                        F.substring(F.col("text"), x.end + 1, F.lit(CONTEXT)))
        return F.struct(F.lower(x.value).alias("value"), text.alias("context"), left.alias("at"))

    holds_any = F.size(F.concat(*PATTERNS)) > 0
    return rows.select("doc_id", "text_key", F.xxhash64("text").alias("text_id"), spans.alias("spans"),
                       F.transform(F.concat(*PATTERNS), context).alias("contexts"),
                       F.when(holds_any, _terms(F.col("text"))).alias("terms"))


def _terms(text: Column) -> Column:
    """The different terms of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _disclosing(docs: DataFrame, found: DataFrame, generalise: float, remove: float, contexts: int) -> DataFrame:
    """``value``, ``term`` and what to do with the term, for terms that disclose a value.

    Values, terms, both together and the total are all counted in different texts.
    """
    places = (found.select("text_id", "terms", F.explode("contexts").alias("near")).groupBy("text_id", F.col("near.value").alias("value"))
              .agg(F.min(F.xxhash64("near.context")).alias("surroundings"), F.first("terms").alias("terms")))
    values = places.groupBy("value").agg(F.count(F.lit(1)).alias("with_value")).where(F.col("with_value") >= contexts)
    together = written(
        places.join(values, "value").select("value", "with_value", "surroundings", F.explode("terms").alias("term"))
        .groupBy("value", "with_value", "term")
        .agg(F.count(F.lit(1)).alias("both"), F.count_distinct("surroundings").alias("surroundings"))
        .where(F.col("surroundings") >= contexts), "terms-with-values")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    candidates = written(together.select("term").distinct(), "candidate-terms")
    if candidates.count() <= SENT:
        # All words of all texts are looked up, so they should stay where they are.
        candidates = F.broadcast(candidates)
    counts = (texts.select(F.xxhash64("text").alias("text_id"), F.explode(_terms(F.col("text"))).alias("term"))
              .join(candidates, "term", "left_semi").distinct()
              .groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    total = F.lit(found.select("text_id").distinct().count())
    # Pointwise mutual information over the value's own information; 1 for a term never seen without the value.
    share = (F.log(total * F.col("both") / (F.col("with_term") * F.col("with_value")))
             / F.log(F.greatest(total / F.col("with_value"), F.lit(1.0001))))
    return (together.join(counts, "term").withColumn("share", share).where(F.col("share") >= generalise)
            .select("value", "term", F.when(F.col("share") >= remove, "term").otherwise("general").alias("kind")))
