"""Grouping spelling variants by PartEnum signatures.

A word's letters, without their order, are a binary vector: one place for each
letter and occurrence.  Words that differ by one inserted, deleted or replaced
letter have vectors that differ in at most two places.  So if the letters are
divided into classes, the two words agree in all classes but two at most, and
share the signature that leaves these two out.  Every word gets one signature
for each pair of classes.

Such words also agree on their first or on their second half.  Signature and
half together are the key of an ordinary equi-join, whose pairs are then
verified.  No pair of near words is missed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import computed_once, read_table, written

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(map(chr, range(0xC0, 0x100)))
#: Classes of letters; two of them are left out of each signature.
CLASSES = 4


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Link each word to the frequent word that it is probably a variant of.

    Takes a table of different words, ``word`` and its number ``n``.  Two
    words are near if one inserted, deleted or replaced character turns one
    into the other.

    Returns for each word ``form`` (the near word with the largest ``n``, of
    equals the first in code-point order, if it is at least ``ratio`` times as
    frequent; else null), ``root`` (where following the forms ends; the word
    itself without a form), ``n``, ``n_near`` (how many words are near) and
    ``form_n``.  Rows with a null word are dropped; an empty table gives an
    empty one.
    """
    words = written(words.select("word", "n").where("word IS NOT NULL"), "words")
    pairs = near_words(words)
    other = F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("word"))
    both = pairs.select("word", F.col("other"), "other_n").union(pairs.select("other", "word", "n"))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(other).alias("best"))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best")).alias("best"))
    found = written(found.select("word", F.col("best.word").alias("form"), "n", "n_near",
                                 (-F.col("best.order")).alias("form_n")), "forms")
    roots = follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5, damage: int = 199) -> DataFrame:
    """Words of at least ``least_length`` letters and ``least_count`` occurrences in all texts.

    Takes ``doc_id`` and ``text``.  Words are maximal runs of the letters of
    ASCII and Latin-1, with A-Z lower-cased.  To have misspellings whose right
    form is known, about one word in ``damage`` loses a letter: those whose
    crc32 of ``doc_id:word`` it divides.  Null texts have no words; words of
    rows without ``doc_id`` lose none; repeated rows count each time.
    """
    low = "abcdefghijklmnopqrstuvwxyz"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", low.upper(), low), F.lit(LETTERS), 0))
                       .alias("run"))
    chance = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run")).cast("binary"))
    runs = computed_once(runs, chance=chance)
    at = (F.col("chance") % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("chance") % damage == 0, shorter).otherwise(F.col("run")).alias("word")
    return (runs.where(F.length("run") >= least_length).select(word).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def word_variants(spark: SparkSession, data_folder: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    return spelling_variants(count_words(read_table(spark, data_folder, "documents")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one character, each pair once, with both numbers."""
    sorted_letters = F.array_join(F.array_sort(F.split("word", "")), "")
    keys = (computed_once(words, letters=sorted_letters)
            .select("word", "n", F.explode(_keys(F.col("word"), F.col("letters"))).alias("key")))
    one, other = keys.alias("one"), keys.alias("other")
    close = F.levenshtein(F.col("one.word"), F.col("other.word"), 1) == 1
    return (one.join(other.hint("merge"), "key").where((F.col("one.word") < F.col("other.word")) & close)
            .select("one.word", "one.n", F.col("other.word").alias("other"), F.col("other.n").alias("other_n")).distinct())


def _keys(word: Column, letters: Column) -> Column:
    """Hashes of every signature of a word with each of its halves; equal hashes of others cost a comparison only.

    Halves are taken for the length of the shorter word of a pair, which is
    this word's own length or one less.
    """
    classes = [ALPHABET[i::CLASSES] for i in range(CLASSES)]
    signatures = [F.concat(F.lit(f"{i}{j}"), F.translate(letters, classes[i] + classes[j], ""))
                  for i, j in combinations(range(CLASSES), 2)]
    halves = []
    for shorter in (F.length(word), F.length(word) - 1):
        first = F.floor(shorter / 2).cast("int")
        halves += [F.struct(shorter, F.lit("first"), F.substring(word, F.lit(1), first)),
                   F.struct(shorter, F.lit("last"), F.right(word, shorter - first))]
    return F.flatten(F.transform(F.array(*signatures), lambda s: F.array(*[F.xxhash64(s, half) for half in halves])))


def follow(steps: DataFrame) -> DataFrame:
    """Where repeated steps from ``word`` to ``root`` end, for steps without a circle.

    Each pass doubles the length of all steps, so the passes grow with the
    logarithm of the longest chain.
    """
    while True:
        steps = written(steps, "steps")
        seen = Observation()
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(onward.hint("merge"), "root", "left").observe(seen, F.count("next").alias("moved"))
        longer = written(longer.select("word", F.coalesce("next", "root").alias("root")), "steps")
        if not seen.get["moved"]:
            return longer
        steps = longer
