"""Language identification by unigram piece models, summed over all segmentations.

A fixed public vocabulary of byte pieces is the same for all languages; each
language has its own probabilities for them.  A word's probability in a
language is the sum over every way to cut it into pieces, found by a forward
pass, so no single segmentation has to be right.  A text belongs to the
language in which its words are most probable.

The piece counts are gathered in one pass over all labelled texts: a piece
counts as often as it is expected in a word when all pieces are equally likely.
Tasks see each different word of a batch once, as flat arrays of bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import read_table
from fleetline.llm.words import small_batches, split_words

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: A piece is looked up as one 64-bit number, so longer pieces of the vocabulary are not used.
LONGEST_PIECE = 8
#: Longer words are cut, so that products of piece probabilities stay above the smallest double.
LONGEST_WORD = 30
#: Probability of a piece never seen in any language, and how many counts the mixture of all languages has in each one.
LEAST, SHARED = 1e-9, 2000.0

#: Letters of ASCII and all bytes of other characters.
IN_LANGUAGE = np.zeros(256, dtype=bool)
IN_LANGUAGE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def identify_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The language of every text.

    Takes ``doc_id``, ``text`` and ``lang``; ``vocabulary`` is a file of
    base64 byte pieces, one a line.  A fifth of the documents, those whose
    ``doc_id`` as text has a crc32 divisible by 5, are held out; the others
    teach if they have a ``lang``.  Predictions see nothing but the text.

    Returns for every row ``doc_id``, ``held_out``, ``lang_pred`` and
    ``score``, the probability of that language among the learned ones.
    Texts that are null or without a letter, and all texts if no language was
    learned, are ``und`` with score 0.  Of equally probable languages the
    first in the alphabet is taken.  Repeated rows count each time; rows
    without ``doc_id`` are learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text", F.col("lang").cast("string").alias("lang"))
    context = docs.sparkSession.sparkContext
    pieces = context.broadcast(read_pieces(vocabulary))
    # One number for each piece and language: bounded by the vocabulary, however large the corpus.
    counts = (rows.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInArrow(_counter(pieces), "lang string, piece int, n double")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow())
    model = context.broadcast(fit(counts, len(pieces.value)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        _predictor(pieces, model), f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of all ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return identify_languages(read_table(spark, data_folder, "documents"), os.path.join(folder, VOCABULARY))


def read_pieces(path: str) -> np.ndarray:
    """The vocabulary's pieces as sorted 64-bit numbers, with every single byte among them."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    pieces += [bytes([b]) for b in range(1, 256)]
    return np.unique([int.from_bytes(p, "little") for p in pieces if len(p) <= LONGEST_PIECE and 0 not in p]).astype(np.uint64)


def fit(counts: pa.Table, pieces: int) -> tuple[list[str], np.ndarray]:
    """The languages and the probability of each piece (rows) in each of them (columns).

    The last row is for byte runs that are no piece.
    """
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((pieces + 1, len(names)))
    column = pc.index_in(counts["lang"], pa.array(names, pa.string())).to_numpy()
    table[counts["piece"].to_numpy(), column] = counts["n"].to_numpy()
    shared = table.sum(1, keepdims=True) / max(table.sum(), 1)
    table = np.maximum((table + SHARED * shared) / (table.sum(0) + SHARED), LEAST)
    table[-1] = 0
    return names, table


class Segments:
    """All pieces inside some byte ranges of ``text``, here called parts.

    Parts are sorted from long to short, so those that reach byte t are the
    first ``alive[t]``.  ``found[i, n - 1]`` is the piece of n bytes that
    starts at byte i of the joined parts.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray):
        lengths = ends - starts + 1
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths = lengths[self.order]
        self.starts = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        within = np.arange(total) - np.repeat(self.starts, lengths)
        # A space stands before each part, as it does in the pieces that begin words.
        joined = np.full(total + LONGEST_PIECE, 32, np.uint8)
        inside = np.flatnonzero(within)
        joined[inside] = text[(np.repeat(starts[self.order] - 1, lengths) + within)[inside]]
        eights = np.ndarray((total,), np.dtype("<u8"), joined, strides=(1,))
        left = np.repeat(lengths, lengths) - within
        self.none = len(pieces)
        self.found = np.full((total, LONGEST_PIECE), self.none, np.int32)
        for n in range(1, LONGEST_PIECE + 1):
            at = np.flatnonzero(left >= n)
            runs = eights[at] & np.uint64(2 ** (8 * n) - 1)
            place = np.minimum(np.searchsorted(pieces, runs), len(pieces) - 1)
            hit = pieces[place] == runs
            self.found[at[hit], n - 1] = place[hit]
        self.alive = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations of the first t bytes, as [t, part, language]."""
        ways = np.zeros((len(self.alive), len(self.lengths), chances.shape[1]))
        ways[0] = 1
        for t in range(1, len(self.alive)):
            some = self.alive[t]
            for n in range(1, min(t, LONGEST_PIECE) + 1):
                ways[t, :some] += ways[t - n, :some] * chances[self.found[self.starts[:some] + t - n, n - 1]]
        return ways

    def totals(self, chances: np.ndarray) -> np.ndarray:
        """Probability of each part (rows) in each language (columns)."""
        totals = np.empty((len(self.lengths), chances.shape[1]))
        totals[self.order] = self.forward(chances)[self.lengths, np.arange(len(self.lengths))]
        return totals

    def expected(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts, pieces in them and how often each is expected there, if all pieces are equally likely."""
        even = np.full((self.none + 1, 1), 1e-4)
        even[self.none] = 0
        ahead = self.forward(even)[:, :, 0]
        back = np.zeros_like(ahead)
        back[self.lengths, np.arange(len(self.lengths))] = 1
        parts, pieces, number = [], [], []
        for t in range(len(self.alive) - 2, -1, -1):
            for n in range(1, min(len(self.alive) - 1 - t, LONGEST_PIECE) + 1):
                some = self.alive[t + n]
                piece = self.found[self.starts[:some] + t, n - 1]
                onward = even[piece, 0] * back[t + n, :some]
                back[t, :some] += onward
                hit = np.flatnonzero(onward)
                parts.append(hit)
                pieces.append(piece[hit])
                number.append(onward[hit] * ahead[t, hit])
        parts = np.concatenate(parts)
        return self.order[parts], np.concatenate(pieces), np.concatenate(number) / back[0, parts]


class Vocabulary:
    """The different words of a batch of texts, long ones cut into parts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, IN_LANGUAGE)
        self.text = words.text
        self.row = np.repeat(np.arange(len(texts)), words.counts())
        _, first, self.word = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.size = len(first)
        starts, ends = words.starts[first], words.ends[first]
        parts = -(-(ends - starts) // LONGEST_WORD)
        self.owner = np.repeat(np.arange(self.size), parts)
        part = np.arange(len(self.owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        self.starts = starts[self.owner] + part * LONGEST_WORD
        self.ends = np.minimum(self.starts + LONGEST_WORD, ends[self.owner])

    def segments(self, pieces: np.ndarray, languages: int) -> Iterator[tuple[np.ndarray, Segments]]:
        """Groups of parts, small enough for a forward pass in all languages, with the words they belong to."""
        step = max(1, (1 << 16) // languages)
        for at in range(0, len(self.owner), step):
            some = slice(at, at + step)
            yield self.owner[some], Segments(self.text, self.starts[some], self.ends[some], pieces)


def _counter(pieces):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(pieces.value)
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            found = Vocabulary(batch["text"])
            langs = batch["lang"].dictionary_encode()
            names = langs.dictionary.to_pylist()
            times = np.zeros((len(names), found.size))
            np.add.at(times, (langs.indices.to_numpy()[found.row], found.word), 1)
            for owner, segments in found.segments(pieces.value, 1):
                part, piece, number = segments.expected()
                for name, n in zip(names, times):
                    sums[name] = sums.get(name, 0) + np.bincount(piece, number * n[owner[part]], size)
        for name, n in sums.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(n[seen])],
                ["lang", "piece", "n"])

    return count


def _predictor(pieces, model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chances = model.value
        for batch in small_batches(batches):
            rows = batch.num_rows
            known = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            best, score = np.zeros(rows, np.int64), np.zeros(rows)
            if names:
                found = Vocabulary(batch["text"])
                logs = np.zeros((len(names), found.size))
                for owner, segments in found.segments(pieces.value, len(names)):
                    totals = np.log(segments.totals(chances))
                    for k in range(len(names)):
                        logs[k] += np.bincount(owner, totals[:, k], found.size)
                texts = np.stack([np.bincount(found.row, n[found.word], rows) for n in logs])
                best = texts.argmax(0)
                score = 1 / np.exp(texts - texts.max(0)).sum(0)
            known &= bool(names)
            languages = pa.array([*names, "und"]).take(pa.array(np.where(known, best, len(names))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], languages, pa.array(np.where(known, score, 0.0))],
                ["doc_id", "held_out", "lang_pred", "score"])

    return predict
