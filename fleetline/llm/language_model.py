"""A log-bilinear language model, trained by noise-contrastive estimation.

The model predicts a unit from the two before it.  Units are the most frequent
words and, for all others, classes of words with equal endings; within a class
a word has its smoothed share of the class.  The vectors of the two context
units add up to a prediction, whose product with every unit's vector, plus the
unit's bias, gives the scores.  Training tells true successors from noise drawn
from the unit frequencies, with the expectation over the noise taken exactly.

Every partition trains on all its texts and the parameters are averaged, round
after round.  Word counts cover the whole training corpus.  A bounded number of
frequent words is sent to every task; the rare rest, which has no hot keys, is
looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import read_table, written
from fleetline.llm.words import Words, split_words

#: Words and word classes that are units, and the length of their vectors.
FREQUENT, CLASSES, SIZE = 192, 64, 16
UNITS = FREQUENT + CLASSES
#: Words whose counts every task gets.
SENT = 65_536
SLOTS = 20
NOISE, ROUNDS, PASSES, STEP = 8.0, 2, 2, 0.15
END = np.uint64(0x5851F42D4C957F2D)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text, by word frequency alone and by the model.

    Takes ``doc_id`` and ``text``.  A fifth of the documents, those whose
    ``doc_id`` as text has a crc32 that leaves 1 when divided by 5, are held
    out; all others are learned from.  Tokens are words and one end per text.

    Returns for every row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.
    Null and blank texts are an end alone.  Rows without ``doc_id`` are
    learned from; repeated rows count each time.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    train = rows.where("NOT held_out").select("text")
    counts = written(train.mapInArrow(_count, "word long, kind int, n long").groupBy("word", "kind").agg(F.sum("n").alias("n")),
                     "word-counts")
    context = docs.sparkSession.sparkContext
    frequencies = Frequencies(counts)
    shared = context.broadcast(frequencies)
    parameters = start(frequencies)
    for _ in range(ROUNDS if frequencies.tokens else 0):
        parts = train.mapInArrow(_trainer(shared, context.broadcast(parameters)), "weight double, numbers array<float>")
        sums = (parts.select("weight", F.posexplode("numbers").alias("at", "number")).groupBy("at")
                .agg((F.sum(F.col("number") * F.col("weight")) / F.sum("weight")).alias("number")))
        parameters = np.array([x.number for x in sums.orderBy("at").collect()], np.float32)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = written(
        rows.mapInArrow(_scorer(shared, context.broadcast(parameters)),
                        f"doc_id {kind}, held_out boolean, n_tokens long, known long, base double, model double, "
                        "rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                 F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("also_known")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(frequencies.tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"))


def document_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Scores of all ``documents``."""
    return score_texts(read_table(spark, data_folder, "documents"))


class Frequencies:
    """What every task needs to know of the training counts; its size has a fixed bound."""

    def __init__(self, counts: DataFrame):
        self.tokens, self.distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
        top = counts.orderBy(F.desc("n"), "word").limit(SENT).collect()
        # A word's slot is the head of its hash.  Of two words in one slot the rarer is treated like the rare rest.
        self.words = np.array([x.word for x in top], np.int64).view(np.uint64)
        self.counts = np.array([x.n for x in top], np.float64)
        self.slots = np.full(1 << SLOTS, -1, np.int32)
        self.slots[(self.words >> np.uint64(64 - SLOTS)).astype(np.int64)[::-1]] = np.arange(len(top), dtype=np.int32)[::-1]
        placed = self.slots[(self.words >> np.uint64(64 - SLOTS)).astype(np.int64)] == np.arange(len(top))
        totals = np.zeros((2, CLASSES))
        for x in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
            totals[:, x.kind] = x.n, x.words
        units = np.flatnonzero(placed[:FREQUENT])
        for i in units:
            totals[:, top[i].kind] -= self.counts[i], 1
        self.unit = np.full(len(top) + 1, -1, np.int32)
        self.unit[units] = units
        self.class_size = totals[0] + 0.5 * (totals[1] + 1)
        self.share = np.concatenate([np.zeros(FREQUENT), self.class_size])
        self.share[units] = self.counts[units] + 0.5
        self.share = (np.maximum(self.share, 0.5) / np.maximum(self.share, 0.5).sum()).astype(np.float32)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent ones, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = self.slots[(words >> np.uint64(64 - SLOTS)).astype(np.int64)]
        return np.where(self.words[at] == words, at, -1)


def _kinds(words: Words) -> np.ndarray:
    """The class of each word by its last two bytes."""
    last = words.text[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.text[words.ends - 2], 0)
    return (last * 31 + before) * 2654435761 % (1 << 32) * CLASSES >> 32


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end after each text, their classes and each text's offset."""
    words = split_words(column)
    ends = words.offsets[1:]
    return (np.insert(words.hashes, ends, END), np.insert(_kinds(words), ends, 0),
            words.offsets + np.arange(len(words.offsets)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, kinds, _ = _tokens(batch["text"])
        found, at, counts = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(kinds[at].astype(np.int32)), pa.array(counts)], ["word", "kind", "n"])


def _units(frequencies: Frequencies, column: pa.Array):
    """Tokens, their place among frequent words, their units, contexts and offsets."""
    words, kinds, offsets = _tokens(column)
    at = frequencies.find(words)
    units = frequencies.unit[at]
    units = np.where(units < 0, FREQUENT + kinds, units)
    end = frequencies.unit[frequencies.find(np.array([END]))][0]
    start = np.full(1, max(end, 0))
    one, two = np.concatenate([start, units[:-1]]), np.concatenate([start, start, units[:-2]])[: len(units)]
    first = offsets[:-1]
    one[first], two[first] = start, start
    second = first[np.diff(offsets) > 1] + 1
    two[second] = start
    return words, at, units, two * UNITS + one, offsets


def start(frequencies: Frequencies) -> np.ndarray:
    """Parameters of a model that predicts the unit frequencies: vectors for both places, for units, and biases."""
    vectors = np.random.default_rng(5).normal(0, 0.1, 3 * UNITS * SIZE)
    return np.concatenate([vectors, np.log(frequencies.share)]).astype(np.float32)


def _parts(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    vectors = parameters[: 3 * UNITS * SIZE].reshape(3, UNITS, SIZE)
    return vectors[0], vectors[1], vectors[2], parameters[3 * UNITS * SIZE :]


def learn(parameters: np.ndarray, speed: np.ndarray, share: np.ndarray, contexts: np.ndarray, units: np.ndarray) -> None:
    """Improve ``parameters`` in place on the units that follow the contexts."""
    pairs, counts = np.unique(contexts.astype(np.int64) * UNITS + units, return_counts=True)
    seen, row = np.unique(pairs // UNITS, return_inverse=True)
    order = np.random.default_rng(len(seen)).permutation(len(seen))
    one, two, out, bias = _parts(parameters)
    noise = NOISE * share
    for some in np.array_split(order, len(order) // 2048 + 1):
        place = np.full(len(seen), -1)
        place[some] = np.arange(len(some))
        mine = place[row] >= 0
        table = np.zeros((len(some), UNITS), np.float32)
        table[place[row[mine]], pairs[mine] % UNITS] = counts[mine]
        left, right = seen[some] % UNITS, seen[some] // UNITS
        guess = one[left] + two[right]
        true = 1 / (1 + np.exp(np.log(noise) - guess @ out.T - bias))
        total = table.sum(1, keepdims=True)
        slope = (table * (1 - true) - total * noise * true) / total.sum()
        back = slope @ out
        change = np.zeros_like(parameters)
        d_one, d_two, d_out, d_bias = _parts(change)
        np.add.at(d_one, left, back)
        np.add.at(d_two, right, back)
        d_out += slope.T @ guess
        d_bias += slope.sum(0)
        speed += change * change
        parameters += STEP * change / np.sqrt(speed + 1e-10)


def _trainer(shared, given):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, parameters = shared.value, given.value.copy()
        speed, tokens = np.zeros_like(parameters), 0
        for batch in batches:
            if batch.num_rows:
                _, _, units, contexts, _ = _units(frequencies, batch["text"])
                for _ in range(PASSES):
                    learn(parameters, speed, frequencies.share, contexts, units)
                tokens += len(units)
        if tokens:
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(tokens)]), pa.array([parameters], pa.list_(pa.float32()))], ["weight", "numbers"])

    return train


def _scorer(shared, given):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, (one, two, out, bias) = shared.value, _parts(given.value)
        whole = np.log10(max(frequencies.tokens + 0.5 * (frequencies.distinct + 1), 0.5))
        for batch in batches:
            if not batch.num_rows:
                continue
            words, at, units, contexts, offsets = _units(frequencies, batch["text"])
            seen, row = np.unique(contexts, return_inverse=True)
            model = np.zeros(len(units))
            order = np.argsort(row, kind="stable")
            for first in range(0, len(seen), 4096):
                some = seen[first : first + 4096]
                scores = (one[some % UNITS] + two[some // UNITS]) @ out.T + bias
                top = scores.max(1, keepdims=True)
                scores -= top + np.log(np.exp(scores - top).sum(1, keepdims=True))
                mine = order[np.searchsorted(row[order], first) : np.searchsorted(row[order], first + len(some))]
                model[mine] = scores[row[mine] - first, units[mine]] / np.log(10)
            frequent = at >= 0
            count = np.where(frequent, np.log10(np.append(frequencies.counts, 0.5)[at] + 0.5), 0.0)
            # A frequent word is its own unit; any other has its share of its class.
            classed = np.flatnonzero(units >= FREQUENT)
            model[classed] += count[classed] - np.log10(np.maximum(frequencies.class_size, 0.5))[units[classed] - FREQUENT]
            rare = np.concatenate([[0], np.cumsum(~frequent)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~frequent].view(np.int64)))
            add = lambda x: pa.array(np.add.reduceat(x, offsets[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(np.diff(offsets)), add(frequent.astype(np.int64)), add(count - whole),
                 add(model), lists], ["doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"])

    return score
