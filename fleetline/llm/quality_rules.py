"""Quality rules whose thresholds follow each language and source.

Every text is measured: words, symbols, repeated lines, words inside repeated
passages.  Mergeable quantile sketches describe how the measures are spread in
each language and source.  Documents are then joined with their group's limits
and judged against their own kind instead of one fixed cutoff for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import computed_once, read_table, written

#: White space between words, as a regular expression and as plain characters.
SPACES, SPACE = r"[\x20\x09-\x0D]+", " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc``, and the measures of its ``text`` beside it.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (such lines equal to an
    earlier one) and ``n_repeat_words`` (words inside a passage of five words
    that occurs again in the text).  All are 0 for null and blank texts.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"),
        F.array_remove(F.split(text, SPACES), "").alias("words"), lines.alias("lines"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                          lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    rows = rows.select(
        "doc", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, windows).alias("windows"))
    kept = ["doc", *MEASURES[:-1]]
    # Equal windows lie side by side once sorted; texts without any skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.select(*kept, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))).alias("windows"))
    twice = F.filter("windows", lambda x, i: (x.window == F.get("windows", i - 1).window)
                     | (x.window == F.get("windows", i + 1).window))
    rows = rows.select(*kept, F.sort_array(F.transform(twice, lambda x: x.at)).alias("places"))
    covered = F.transform("places", lambda at, i: F.coalesce(F.least(F.get("places", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    return computed_once(rows.select("doc", *MEASURES[:-1], "places"), n_repeat_words=repeated).drop("places")


#: Smallest spread that counts for each measure, so that a group of all but equal texts doesn't reject every exception.
LEAST_SPREAD = {"symbol_share": 0.01, "dup_line_share": 0.08, "mean_word": 0.15}
#: A measure fails beyond so many spreads from its group's middle; the mean word of a short text varies more.
FENCE, SHORT_TEXT = 6.0, 128.0
#: The middle and the spread are taken between these quantiles, so junk decides them only where it fills two fifths.
LOW, HIGH = 0.2, 0.6


def judge(measures: DataFrame, lang: str = "lang", source: str = "source", text: str = "text_key") -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under ten words and for those of which
    over a fifth lies in repeated passages.  ``kept`` holds for the others
    whose shares of symbols and of repeated lines are not above the limits of
    their source, their language and the corpus, and whose mean word length is
    usual in their language.  A source can thus be judged more strictly than
    its language, but one full of junk can't excuse it, nor reject clean texts.

    Equal texts, known by the column ``text`` or a hash of it, count once in a
    limit.  A null language or source is a group of its own.
    """
    keys = {"group_lang": F.col(lang), "group_source": F.col(source)}
    limits = _limits(measures.select(*[c.alias(k) for k, c in keys.items()], F.xxhash64(text).alias("group_text"), "n_words",
                                     *[share.alias(name) for name, share in _shares().items()]))
    found = measures.join(limits, [c.eqNullSafe(limits[k]) for k, c in keys.items()], "left")
    shares = _shares()
    slack = F.col("mean_word_slack") * (1 + F.sqrt(SHORT_TEXT / F.greatest("n_words", F.lit(1))))
    within = (shares["mean_word"].between(F.col("mean_word_low") - slack, F.col("mean_word_high") + slack)
              & (shares["symbol_share"] <= F.col("symbol_share_most")) & (shares["dup_line_share"] <= F.col("dup_line_share_most")))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return found.select(*[measures[name] for name in measures.columns], failed.alias("base_failed"),
                        (~failed & F.coalesce(within, F.lit(True))).alias("kept"))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass; see ``judge``.  Nothing but ``text``, ``lang`` and ``source`` is looked at."""
    return judge(text_measures(docs), "doc.lang", "doc.source", "doc.text").where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measures and verdict of each of the ``documents``."""
    docs = read_table(spark, data_folder, "documents").select("doc_id", "text", "lang", "source")
    measures = written(text_measures(docs).select("doc.doc_id", "doc.lang", "doc.source", F.xxhash64("doc.text").alias("text_key"),
                                                *MEASURES), "measures")
    return judge(measures).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept")


def _shares() -> dict[str, Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {"symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
            "mean_word": share("word_chars", "n_words")}


def _limits(shares: DataFrame) -> DataFrame:
    """What is usual in each language and source, from sketches that merge across tasks."""
    texts = shares.where("n_words > 0").dropDuplicates(["group_lang", "group_source", "group_text"])
    level = F.grouping_id().alias("level")
    sketches = written(texts.rollup("group_lang", "group_source").agg(
        level, *[F.kll_sketch_agg_double(name).alias(name) for name in LEAST_SPREAD]), "sketches")
    quantile = lambda name, at: F.kll_sketch_get_quantile_double(name, F.lit(at))
    spread = lambda name, low: F.greatest(quantile(name, HIGH) - quantile(name, low), F.lit(LEAST_SPREAD[name])) * FENCE
    most = {f"{name}_most": quantile(name, HIGH) + spread(name, LOW) for name in ("symbol_share", "dup_line_share")}
    corpus = sketches.where("level = 3").select(*[c.alias(k) for k, c in most.items()]).first()
    languages = sketches.where("level = 1").select(
        F.col("group_lang").alias("language"), *[c.alias(f"language_{k}") for k, c in most.items()],
        quantile("mean_word", 1 - HIGH).alias("mean_word_low"), quantile("mean_word", HIGH).alias("mean_word_high"),
        spread("mean_word", 1 - HIGH).alias("mean_word_slack"))
    groups = sketches.where("level = 0").select("group_lang", "group_source", *[c.alias(k) for k, c in most.items()])
    return groups.join(languages, F.col("group_lang").eqNullSafe(F.col("language"))).select(
        "group_lang", "group_source", "mean_word_low", "mean_word_high", "mean_word_slack",
        *[F.least(k, f"language_{k}", F.lit(corpus[k] if corpus else None)).alias(k) for k in most])
