"""Near-equal lines across a corpus, of which one is kept.

A line is the set of its character shingles: up to sixteen characters from the
start of each word on, in lower case.  Words of more than sixteen characters,
such as URLs and text without spaces, have further shingles at their punctuation
and letters outside a-z, or at every character where there are none, so that
each character of a line counts.  The set's MinHash signature is the smallest
few hashes of that set.  Lines that share one of these values lie in one bucket.
Pairs of a bucket that share a second value are compared exactly, and linked
lines are joined into components by distributed union-find.

Equal lines are one node from the start, so a line that is repeated a million
times is compared once.  A frequent passage crowds the buckets of its shingles,
and these do not try all pairs.  Most lines have enough other buckets to meet
every similar line there.  The few that don't are first compared with the lines
at the ends of their buckets, then by their rarest shingles, which finds every
pair that is left.  In a large group of loosely similar lines that is nearly
every pair, so lines are told apart there by short sketches of their sets, and
a line brings one pair for each component near it, not one for each near line.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.components import components
from fleetline.llm.tables import computed_once, read_table, written

#: A character of a word, and white space.
LETTER, SPACE = r"\S", r"\s"
#: What lies between the starts of two shingles: the last sixteen or fewer characters of a word, or in a longer one
#: the characters up to the next that is no a-z or digit, or a single character if that one is too far away.
STEP = rf"{LETTER}{{1,16}}+(?!{LETTER}){SPACE}*+|{LETTER}[a-z0-9]{{0,14}}+(?![a-z0-9])|{LETTER}"
#: Single ranges with nearly all characters of words and of lines.  They match faster than negated classes.
WORD, LINE = r"[!-\uD7FF]", r"[ -\uD7FF]"
#: The shingle is looked at ahead and only the step consumed, so that shingles overlap.  The first choice of both
#: finds what the others would, but sooner.
SHINGLES = rf"(?=({WORD}{LINE}{{15}}|{LETTER}[^\r]{{0,15}}))(?:{WORD}{{1,16}}+ |{STEP})"
#: Hash values in a signature, and how many of them must lie in buckets that are not crowded.
SIGNATURE, ENOUGH = 8, 5
#: A bucket of up to this many lines has all its pairs tried.
CROWD = 8
#: Longs of 64 bits in a sketch.  Sets of up to several hundred shingles can be told apart by 512 bits.
SKETCH = 8


def line_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per line with a word: ``doc_id``, ``doc_key``, ``line`` (from 0), ``keep_id``, ``keep_line``, ``kept``.

    Lines are linked when their shingle sets' intersection is at least
    ``percent`` hundredths of the union.  Of each component the line of the
    smallest ``doc_id``, and there the first, is kept.  Lines without a word
    are not listed, so null and blank texts give no row.  Rows that repeat
    another one entirely have the same ``doc_key`` and the same result.
    """
    lines = _lines(docs)
    distinct = written(
        lines.withColumn("hashes", _hashes(F.col("text")))
        .select("doc_id", "doc_key", "line", "node", F.size("hashes").alias("size"), F.slice("hashes", 1, SIGNATURE).alias("signature"))
        .groupBy("node").agg(F.min(F.struct("doc_id", "doc_key", "line")).alias("first"), F.first("size").alias("size"),
                             F.first("signature").alias("signature")),
        "distinct-lines")
    values = distinct.select("node", "size", F.explode("signature").alias("value"))
    buckets = values.groupBy("value").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    shared = written(values.join(buckets.hint("shuffle_hash"), "value"), "shared-values")
    crowded = written(_crowded(shared, percent), "crowded-lines")
    pairs = written(_promising(_neighbours(shared, percent).union(_ends(shared, crowded)).distinct(), distinct, percent), "line-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowded).distinct()
    sets = written(_texts(docs, distinct, nodes).select("node", _hashes(F.col("text")).alias("shingles")), "line-shingles")
    links = written(_similar(pairs, sets, percent), "line-links")
    roots = components(links)
    rare = written(_rarest(crowded, sets, percent), "rare-shingles")
    for search in _dealt, _nearest, _rest:
        more = written(_similar(written(search(_rooted(rare, roots), percent), "rare-pairs"), sets, percent), "line-links")
        if not more.isEmpty():
            links = links.union(more)
            roots = components(links)
    # Most lines are like no other and stay; only the linked ones are grouped.
    firsts, members = distinct.select("node", "first"), roots.union(roots.select("root", "root")).distinct()
    best = firsts.join(members, "node").groupBy("root").agg(F.min("first").alias("best"))
    linked = members.join(best, "root").select("node", "best")
    keep = firsts.join(linked, "node", "left").select("node", F.coalesce("best", "first").alias("keep"))
    place = F.struct("doc_id", "doc_key", "line")
    return lines.drop("text").join(keep, "node").select(
        "doc_id", "doc_key", "line", F.col("keep.doc_id").alias("keep_id"), F.col("keep.line").alias("keep_line"),
        place.eqNullSafe(F.col("keep")).alias("kept"))


def drop_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one line of each component left in ``text``.

    A document that had words and has lost all of them is dropped, as its
    lines stay elsewhere.  Null and blank texts stay as they are.
    """
    dropped = line_duplicates(docs, percent).where(~F.col("kept")).select("doc_key", "line").distinct()
    # Written first, so that the shuffle files of all lines are gone when the texts are shuffled.
    dropped = written(dropped.groupBy("doc_key").agg(F.collect_set("line").alias("lines")), "dropped-lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _doc_key().alias("doc_key"))
    rows = rows.join(dropped.hint("merge"), "doc_key", "left")
    rows = computed_once(rows, every=F.when(F.col("lines").isNotNull(), F.split("doc.text", "\n")))
    # Line numbers are subtracted as sets, however many lines a text has.
    rows = computed_once(rows, numbers=F.array_except(F.sequence(F.lit(0), F.size("every") - 1), "lines"))
    rest = F.array_join(F.transform("numbers", lambda i: F.get("every", i)), "\n")
    rows = computed_once(rows, rest=F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(rest))
    rows = rows.where(F.col("lines").isNull() | (F.col("rest").rlike(LETTER)))
    return rows.select(*[F.col("rest").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def duplicate_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Every line of the ``documents`` with the line that stays for it."""
    return line_duplicates(read_table(spark, data_folder, "documents")).drop("doc_key")


def _doc_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    # The key is found before the text is split, once for each document.
    rows = docs.select("doc_id", "text", _doc_key().alias("doc_key"))
    rows = rows.select("doc_id", "doc_key", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return rows.where(F.col("text").rlike(LETTER)).withColumn("node", F.xxhash64("text"))


def _hashes(text: Column) -> Column:
    """The shingles' hashes, smallest first; the first few are the signature."""
    hashes = F.transform(F.regexp_extract_all(F.lower(text), F.lit(SHINGLES), F.lit(1)), lambda x: F.xxhash64(x))
    return F.sort_array(F.array_distinct(hashes))


def _crowded(shared: DataFrame, percent: int) -> DataFrame:
    """The lines (node) with so many values in crowded buckets that a similar line may share no other value with them."""
    # Similar sets differ in at most this part of either one, and each difference costs one shared value at most.
    enough = F.least(F.lit(ENOUGH), F.floor(F.col("size") * (100 - percent) / percent) + 1)
    return (shared.where(F.col("lines") > CROWD).groupBy("node", "size").agg(F.count(F.lit(1)).alias("crowded"))
            .where(F.least("size", F.lit(SIGNATURE)) - F.col("crowded") < enough).select("node"))


def _neighbours(shared: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of lines in buckets that are not crowded, if their sets' sizes allow them to be similar."""
    small = shared.where(F.col("lines") <= CROWD)
    x, y = (small.select("value", F.col("node").alias(name), F.col("size").alias(f"size_{name}")) for name in "ab")
    return x.join(y, "value").where("a < b").where(
        F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent).select("a", "b")


def _ends(shared: DataFrame, crowded: DataFrame) -> DataFrame:
    """Each crowded line with the two at the ends of its buckets, which joins large groups of near copies."""
    values = shared.join(crowded, "node", "left_semi").select("value", "node")
    ends = values.groupBy("value").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = values.join(ends, "value").select("node", F.explode(F.array("low", "high")).alias("end"))
    return pairs.where("node <> end").select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b"))


def _promising(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose sizes fit and that share two values of their signatures, or all if there are fewer."""
    a, b = (distinct.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("signature").alias(f"signature_{name}"))
            for name in "ab")
    less, more = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return (pairs.join(a, "a").join(b, "b").where(less * 100 >= more * percent)
            .where(F.size(F.array_intersect("signature_a", "signature_b")) >= F.least(F.lit(2), less)).select("a", "b"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    # The union is as large as both sets less what they share.
    shared, total = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return both.where(shared * (100 + percent) >= total * percent).select("a", "b")


def _rarest(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each of the ``crowded`` lines, of which similar lines share at least one.

    Similar sets share at least ``percent`` hundredths of the larger one.  If
    all sets are put in one order, such sets have a shingle in common before
    either has too few left.  With the rarest first, a frequent passage brings
    no lines together.  ``left`` counts a line's shingles from this one on.
    """
    lines = sets.join(crowded, "node", "left_semi").select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = lines.groupBy("shingle").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    # Shingles of one line only are the rarest; they take up places in the order but bring no pair.
    common = (lines.join(counts, "shingle").groupBy("node", "size")
              .agg(F.sort_array(F.collect_list(F.struct("lines", "shingle"))).alias("common")))
    places = F.size("common") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    sketches = sets.join(crowded, "node", "left_semi").select("node", _sketch(F.col("shingles")).alias("sketch"))
    return (common.where(places > 0).join(sketches, "node")
            .select("node", "size", "sketch", F.size("common").alias("all"), F.posexplode(F.slice("common", 1, places)).alias("place", "rare"))
            .select("node", "size", "sketch", (F.col("all") - F.col("place")).alias("left"), "rare.shingle"))


def _sketch(shingles: Column) -> Column:
    """Bits that tell for each part of all hashes whether the set has an odd number of them.

    A shingle that only one of two sets has turns one bit, so two sketches
    differ in no more bits than their sets do in shingles.
    """
    def bits(part: Column) -> Column:
        own = F.filter(shingles, lambda x: F.pmod(x, F.lit(SKETCH)) == part)
        return F.aggregate(own, F.lit(0).cast("long"), lambda seen, x: seen.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(x, 58).cast("int"))))

    return F.transform(F.array(*[F.lit(part) for part in range(SKETCH)]), bits)


def _rooted(rare: DataFrame, roots: DataFrame) -> DataFrame:
    return rare.join(roots, "node", "left").select("node", "size", "sketch", "left", "shingle", F.coalesce("root", "node").alias("root"))


def _dealt(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of lines of different components that share a shingle, where many share it only within small groups."""
    buckets = (rare.groupBy("shingle").agg(F.count(F.lit(1)).alias("lines"), (F.min("root") < F.max("root")).alias("several"))
               .where("several").select("shingle", F.ceil(F.col("lines") / CROWD).alias("groups")))
    dealt = rare.join(buckets, "shingle").withColumn("group", F.pmod(F.xxhash64("node", "shingle"), "groups"))
    return _ordered(_fitting(dealt, dealt, ["shingle", "group"], percent))


def _nearest(rare: DataFrame, percent: int) -> DataFrame:
    """Of the pairs of ``_rest``, the one with the least difference for each line and each component near it."""
    pairs = _outside(rare, percent).select("x.node", "y.root", F.struct(_difference().alias("difference"), "y.node").alias("other"))
    nearest = pairs.groupBy("node", "root").agg(F.min("other").alias("other"))
    return _ordered(nearest.select(F.struct("node").alias("x"), F.struct("other.node").alias("y")))


def _rest(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of lines of different components that share a shingle which more lines have than fit in one group."""
    return _ordered(_outside(rare, percent))


def _outside(rare: DataFrame, percent: int) -> DataFrame:
    # Lines outside a shingle's largest component are compared with all that have it.
    main = (rare.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("lines"))
            .groupBy("shingle").agg(F.max(F.struct("lines", "root")).alias("main"), F.sum("lines").alias("lines"),
                                    F.count(F.lit(1)).alias("roots"))
            .where((F.col("roots") > 1) & (F.col("lines") > CROWD)).select("shingle", F.col("main.root").alias("main")))
    return _fitting(rare.join(main, "shingle").where("root <> main"), rare, ["shingle"], percent)


def _fitting(asking: DataFrame, answering: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Pairs (x, y) of lines with equal ``keys`` and of different components that can be similar.

    At the first shingle that two lines share, what is left of either must
    hold all that similar sets of their sizes have in common.  Their sketches
    must not differ in more bits than such sets do in shingles.
    """
    x, y = (rows.select(*keys, F.struct("node", "root", "size", "left", "sketch").alias(name))
            for rows, name in ((asking, "x"), (answering, "y")))
    both = F.col("x.size") + F.col("y.size")
    return (x.join(y, keys).where("x.root <> y.root")
            .where(F.least("x.left", "y.left") * (100 + percent) >= both * percent)
            .where(_difference() * (100 + percent) <= both * (100 - percent)))


def _difference() -> Column:
    """In how many bits the sketches of x and y differ."""
    bits = [F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i)))) for i in range(SKETCH)]
    return functools.reduce(operator.add, bits)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _texts(docs: DataFrame, distinct: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text of every line in ``nodes``, read from the document where it comes first."""
    places = (distinct.join(nodes, "node", "left_semi")
              .groupBy(F.col("first.doc_key").alias("doc_key")).agg(F.collect_set("first.line").alias("lines")))
    found = docs.select(_doc_key().alias("doc_key"), "text").join(places.hint("merge"), "doc_key").select("lines", "text")
    found = computed_once(found, every=F.split("text", "\n"))
    texts = found.select(F.explode(F.transform("lines", lambda i: F.get("every", i))).alias("text"))
    return texts.select(F.xxhash64("text").alias("node"), "text").dropDuplicates(["node"])
