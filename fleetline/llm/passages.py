"""Passages that documents share, found by collinear chaining.

Of every sixteen runs of eight words in a row the one with the smallest hash is
kept, so that equal passages keep equal runs wherever they stand.  Two kept
runs in succession are a seed.  A seed links each document that has it to the first one that does:
however common a passage is, the number of matches grows with its occurrences
and not with their pairs.  Matches of two documents that lie in the same order
in both are chained, gaps lowering the score, with a Fenwick tree finding the
best predecessor.  The chains' texts are then aligned word by word, which
yields the exact ends of the passage and how much of it is equal.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import read_table, written
from fleetline.llm.words import mix, shingles, split_words

SEED, WINDOW = 8, 16
#: Words by which an equal passage can reach beyond its outermost seeds, and bytes read there.
BEYOND, MARGIN = SEED + WINDOW - 2, 700
#: Score that a word of gap costs a chain, and an unequal word an alignment.
GAP_COST, UNEQUAL = 0.3, 2
CHAIN = "doc_id {0}, source_id {0}, word int, source_word int, left long, right long, source_left long, source_right long, runs array<int>"
COLUMNS = ["start_word", "end_word", "source_start", "source_end", "words", "equal_words"]


def shared_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with an earlier one.

    Takes ``doc_id`` and ``text``.  Returns one row per passage of ``doc_id``
    and the ``source_id`` that has it too: ``start_word``, ``end_word``,
    ``source_start`` and ``source_end`` (words from 0, ends exclusive),
    ``words`` and ``equal_words``, of which at least ``percent`` hundredths
    are equal word by word, without regard to A-Z case.

    The source is the smallest ``doc_id`` that has a seed of the passage.
    Null and short texts have no passages, rows without ``doc_id`` take no
    part, and rows that repeat a ``doc_id`` are one document.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    seeds = docs.mapInArrow(_seeds, f"seed long, doc_id {kind}, at long")
    first = (seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
             .where("first.doc_id < last").select("seed", "first"))
    matches = (seeds.join(first.hint("merge"), "seed").where("doc_id > first.doc_id")
               .select("doc_id", F.col("first.doc_id").alias("source_id"), "at", F.col("first.at").alias("source_at")))
    chains = matches.repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id", "at")
    chains = written(chains.mapInArrow(_chainer(least_words), CHAIN.format(kind))
                     .withColumn("chain", F.monotonically_increasing_id()), "chains")
    parts = written(_texts(docs, chains), "passages")
    sides = [parts.where("side" if side else "NOT side").select("chain", F.col("part").alias(name))
             for side, name in ((False, "text"), (True, "source_text"))]
    both = chains.join(sides[0], "chain").join(sides[1], "chain").drop("chain")
    aligned = both.mapInArrow(_aligner, f"doc_id {kind}, source_id {kind}, " + ", ".join(f"{c} int" for c in COLUMNS))
    return aligned.where(f"words >= {least_words} AND equal_words * 100 >= words * {percent}").distinct()


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Passages of fifty words and more that two of the ``documents`` share."""
    return shared_passages(read_table(spark, data_folder, "documents"))


def _slide(values: np.ndarray, size: int, function) -> np.ndarray:
    """``function`` (minimum or maximum) of ``size`` values from each place on; size is a power of two."""
    step = 1
    while step < size:
        values = np.concatenate([function(values[:-step], values[step:]), values[-step:]])
        step *= 2
    return values


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of each text, once each; ``at`` holds the first word's number and its byte."""
    for batch in batches:
        words = split_words(batch["text"])
        if len(words.hashes) < SEED:
            continue
        counts = words.counts()
        row = np.repeat(np.arange(batch.num_rows), counts)
        found, offsets = shingles(words, SEED)
        place = np.arange(len(words.hashes)) - words.offsets[row]
        whole = place + SEED <= counts[row]
        hashes = np.full(len(row), np.iinfo(np.uint64).max, np.uint64)
        hashes[whole] = found[offsets[row[whole]] + place[whole]]
        lowest = _slide(hashes, WINDOW, np.minimum)
        # A run is kept if it is the lowest of some window that covers it.
        covering = _slide(lowest[::-1], WINDOW, np.maximum)[::-1]
        at = np.flatnonzero((covering == hashes) & whole)
        at, following = at[:-1], at[1:]
        at, following = (x[row[at] == row[following]] for x in (at, following))
        names = mix(hashes[at] * np.uint64(0xA24BAED4963EE407) + hashes[following])
        order = np.lexsort((at, names, row[at]))
        at, names = at[order], names[order]
        again = np.zeros(len(at), bool)
        again[1:] = (names[1:] == names[:-1]) & (row[at[1:]] == row[at[:-1]])
        at, names = at[~again], names[~again]
        byte = words.starts[at] - words.rows[row[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), batch["doc_id"].take(pa.array(row[at])), pa.array((place[at] << 32) + byte)],
            ["seed", "doc_id", "at"])


def _chainer(least_words: int):
    """Chains of each pair of documents, from matches that arrive sorted by pair and place."""
    names = ["doc_id", "source_id", "word", "source_word", "left", "right", "source_left", "source_right", "runs"]

    def chains(pair: tuple, x: np.ndarray, y: np.ndarray) -> Iterator[tuple]:
        a, b = x >> 32, y >> 32
        for chain in chain_matches(a, b):
            if a[chain[-1]] - a[chain[0]] + SEED + WINDOW + 2 * BEYOND >= least_words:
                i, j = chain[0], chain[-1]
                shifts = (b - a)[chain] - (b - a)[i]
                turns = np.flatnonzero(np.diff(shifts, prepend=shifts[0] - 1))
                runs = np.stack([(a[chain] - a[i])[turns], shifts[turns]], 1).ravel()
                yield (*pair, int(a[i]), int(b[i]), *(int(v & 0xFFFFFFFF) for v in (x[i], x[j], y[i], y[j])), runs.tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            schema = pa.schema([(n, batch["doc_id"].type if i < 2 else pa.list_(pa.int32()) if n == "runs" else
                                 pa.int32() if "word" in n else pa.int64()) for i, n in enumerate(names)])
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            done, rest = _whole_pairs(table)
            yield _batch(done, chains, schema)
        if rest is not None:
            yield _batch(rest, chains, schema)

    return run


def _borders(table: pa.Table) -> np.ndarray:
    ids = [table[c].combine_chunks() for c in ("doc_id", "source_id")]
    new = np.zeros(len(table), bool)
    new[:1] = True
    for column in ids:
        new[1:] |= pa.compute.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _whole_pairs(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The table without its last pair, which may go on in the next batch, and that pair."""
    last = int(_borders(table)[-1])
    return table.slice(0, last), table.slice(last)


def _batch(table: pa.Table, chains, schema: pa.Schema) -> pa.RecordBatch:
    out = []
    if len(table):
        borders = _borders(table)
        x, y = (table[c].to_numpy() for c in ("at", "source_at"))
        ids = [table[c].take(pa.array(borders)).to_pylist() for c in ("doc_id", "source_id")]
        for doc_id, source_id, a, b in zip(*ids, borders, [*borders[1:], len(table)]):
            out += chains((doc_id, source_id), x[a:b], y[a:b])
    columns = zip(*out) if out else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def chain_matches(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Divide matches at words ``a`` (ascending) and ``b`` into chains that ascend in both.

    The best chain ending in a run of matches scores the words it covers less
    a cost for every word of gap.
    """
    # Matches that go on in step are one run.
    cut = np.flatnonzero((np.diff(b - a) != 0) | (np.diff(a) > 4 * WINDOW)) + 1
    starts, ends = np.concatenate([[0], cut]), np.concatenate([cut, [len(a)]])
    if len(starts) == 1:
        return [np.arange(len(a))]
    runs = [(int(a[i]), int(b[i]), int(a[j - 1]) + SEED, int(b[j - 1]) + SEED) for i, j in zip(starts, ends)]
    ranks = sorted({run[3] for run in runs})
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ranks) + 1)
    score, before, open_runs = [0.0] * len(runs), [-1] * len(runs), []
    for i, (a0, b0, a1, b1) in enumerate(runs):
        while open_runs and open_runs[0][0] <= a0 + SEED:  # seeds may overlap where words were inserted
            _, j = heappop(open_runs)
            entry = score[j] + GAP_COST * (runs[j][2] + runs[j][3]), j
            at = bisect_right(ranks, runs[j][3])
            while at <= len(ranks):
                tree[at] = max(tree[at], entry)
                at += at & -at
        at, best = bisect_right(ranks, b0 + SEED), (-np.inf, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a0 + b0)
        score[i] = a1 - a0 + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
        heappush(open_runs, (a1, i))
    chains, used = [], [False] * len(runs)
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(np.arange(starts[i], ends[i]))
            i = before[i]
        if chain:
            chains.append(np.concatenate(chain[::-1]))
    return chains


def _texts(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """The bytes of both sides of each chain, with a margin, and how many of them lie before the first seed."""
    side = lambda flag, doc, left, right: F.struct(F.lit(flag).alias("side"), F.col(doc).alias("doc_id"), F.col(left).alias("left"), F.col(right).alias("right"))
    wanted = chains.select("chain", F.explode(F.array(
        side(False, "doc_id", "left", "right"), side(True, "source_id", "source_left", "source_right"))).alias("x")).select("chain", "x.*")
    text, begin = F.col("text").cast("binary"), F.greatest(F.col("left") - MARGIN, F.lit(0))
    part = F.struct(
        F.substring(text, (begin + 1).cast("int"), (F.col("left") - begin).cast("int")).alias("before"),
        F.substring(text, (F.col("left") + 1).cast("int"), (F.col("right") - F.col("left") + MARGIN).cast("int")).alias("rest"),
        (begin > 0).alias("cut"), (F.col("right") + MARGIN < F.length(text)).alias("goes_on"))
    return wanted.hint("merge").join(docs, "doc_id").select("chain", "side", part.alias("part"))


def _sides(column: pa.StructArray) -> tuple[list[np.ndarray], np.ndarray]:
    """The words of each part, without those cut in two, and the number of words before the first seed."""
    before, rest = split_words(column.field("before")), split_words(column.field("rest"))
    cut, goes_on = (column.field(c).to_numpy(zero_copy_only=False) for c in ("cut", "goes_on"))
    parts, numbers = [], []
    for i in range(len(column)):
        head = before.hashes[before.offsets[i] + cut[i] : before.offsets[i + 1]]
        parts.append(np.concatenate([head, rest.hashes[rest.offsets[i] : rest.offsets[i + 1] - goes_on[i]]]))
        numbers.append(len(head))
    return parts, np.array(numbers, np.int64)


def _aligner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (texts, heads), (sources, source_heads) = _sides(batch["text"]), _sides(batch["source_text"])
        found = [align(*row) for row in zip(texts, sources, heads, source_heads, batch["runs"].to_pylist())]
        found = np.array(found, np.int64).reshape(-1, 6)
        found[:, :2] += (batch["word"].to_numpy() - heads)[:, None]
        found[:, 2:4] += (batch["source_word"].to_numpy() - source_heads)[:, None]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source_id"], *(pa.array(c, pa.int32()) for c in found.T)],
                                         ["doc_id", "source_id", *COLUMNS])


def align(x: np.ndarray, y: np.ndarray, x0: int, y0: int, runs: list[int]) -> tuple[int, int, int, int, int, int]:
    """Align words ``x`` and ``y`` along a chain whose first seed begins at ``x0`` and ``y0``.

    ``runs`` holds, flat, where each run of seeds starts after the first one
    and by how much ``y`` is shifted there.  Returns the passage's ends in
    both, its length and its number of equal words.
    """
    places, shifts = [x0 + p for p in runs[::2]], [y0 - x0 + s for s in runs[1::2]]

    def equal(start: int, end: int, shift: int) -> np.ndarray:
        start, end = max(start, -shift, 0), min(end, len(x), len(y) - shift)
        return x[start:end] == y[start + shift : end + shift] if end > start else np.zeros(0, bool)

    # Between two runs the alignment changes its shift where that leaves the most words equal.
    borders = [places[0]]
    for (p, s), (q, t) in zip(zip(places, shifts), zip(places[1:], shifts[1:])):
        old, new = equal(p, q, s), equal(p, q, t)
        n = q - p
        old = np.concatenate([old, np.zeros(n - len(old), bool)])[:n]
        new = np.concatenate([np.zeros(n - len(new), bool), new])[:n]
        borders.append(p + int(np.argmax(np.concatenate([[0], np.cumsum(old)]) + np.concatenate([np.cumsum(new[::-1])[::-1], [0]]))))
    score = lambda same: np.cumsum(np.where(same, 1, -UNEQUAL))
    ahead = score(equal(0, places[0], shifts[0])[::-1])
    start = places[0] - (int(ahead.argmax()) + 1 if len(ahead) and ahead.max() > 0 else 0)
    after = score(equal(borders[-1], len(x), shifts[-1]))
    end = borders[-1] + (int(after.argmax()) + 1 if len(after) and after.max() > 0 else 0)
    edges = [start, *borders[1:], end]
    same = sum(int(equal(p, q, s).sum()) for p, q, s in zip(edges, edges[1:], shifts))
    source = start + shifts[0], end + shifts[-1]
    return start, end, *source, max(end - start, source[1] - source[0]), same
