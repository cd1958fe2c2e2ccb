"""Short codes for vectors by product quantisation, with Orchard's nearest-entry search.

Each vector is cut into parts, and each part is replaced by the number of the
nearest entry of that part's codebook.  Codebooks are improved in rounds: all
parts are assigned, then every entry moves to the mean of its parts.

The nearest entry is found by Orchard's search.  Every entry has a list of the
others, nearest first.  The search walks down the list of the best entry so
far; as soon as another one is nearer, it goes on in that one's list.  Entries
already measured are marked and not measured again.  By the triangle inequality
it may stop at the first entry that lies further away from the best one than
twice the part's distance.

All arithmetic is on integers, so the codes don't depend on how Spark divides
the rows.  A codebook has a fixed size; only sums for its entries are gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import read_table, written

#: Vector components are multiplied by this and rounded down; larger ones than this limit count as the limit.
SCALE, LIMIT = 1024, 2.0**27
#: How many entries of a list are looked at in one step, and for how many vectors at a time.
STEP, BLOCK = 16, 1024


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array [part, entry, component].

    Takes ``vec_id``, ``embedding`` and ``label``.  Rows whose vector is null,
    or holds a null, infinite or undefined component, are dropped, and so are
    vectors that differ in length from that of the smallest ``vec_id``.  That
    length must be a multiple of ``parts``.  The codebooks start with the
    vectors of the smallest ids; of equal ids the smaller vector comes first,
    and null ids come last.  If there are fewer vectors than ``entries``, the
    codebooks are that much smaller.  Of equally near entries the first is taken.

    Returns ``vec_id``, ``label``, ``code`` (list of entry numbers) and
    ``error``, the summed squared distance to the entries.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LIMIT)), F.lit(-LIMIT)))
                        .cast("int"))
    kept = written(vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", "label", whole.alias("vector")), "vectors")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return kept.select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros(
            (parts, 0, 0), np.int64)
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    books = np.array([x.vector for x in first if len(x.vector) == length], np.int64)
    books = books.reshape(len(books), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = (kept.select("vector").mapInArrow(_summer(spark.sparkContext.broadcast(books)),
                                                 "part int, entry int, n long, total array<long>")
                .select("part", "entry", "n", F.posexplode("total").alias("at", "x")).groupBy("part", "entry", "at")
                .agg(F.sum("n").alias("n"), F.sum("x").alias("x")).toArrow())
        part, entry, at, n, x = (sums[name].to_numpy() for name in ("part", "entry", "at", "n", "x"))
        books[part, entry, at] = x // n
    kind = vectors.schema["vec_id"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    return kept.mapInArrow(_coder(spark.sparkContext.broadcast(books)),
                           f"vec_id {kind}, label {label}, code array<int>, error long"), books


def vector_codes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Four-byte codes of all ``embeddings``, with the error of each row and of each label."""
    coded, books = compress_vectors(read_table(spark, data_folder, "embeddings"))
    coded = written(coded, "codes")
    # Written first, so that Spark knows its size and can split a label with many rows.
    labels = written(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("code", lambda entry: F.lpad(F.hex(entry), 2, "0")), ""))
    return (coded.alias("one").join(labels.alias("all"), F.col("one.label").eqNullSafe(F.col("all.label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


class Orchard:
    """Nearest-entry search in one codebook."""

    def __init__(self, book: np.ndarray):
        self.book = book
        gaps = _square(book[:, None] - book[None])
        # Every list ends with the entry itself, at an endless distance, where each search stops.
        np.fill_diagonal(gaps, np.iinfo(np.int64).max)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, 1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equal ones, and its squared distance."""
        entries = len(self.book)
        best = np.zeros(len(points), np.int64)
        distance = _square(points - self.book[0])
        marked = np.zeros((len(points), entries), bool)
        marked[:, 0] = True
        place = np.zeros(len(points), np.int64)
        open_ = np.arange(len(points))
        while len(open_):
            at = np.minimum(place[open_, None] + np.arange(STEP), entries - 1)
            here = best[open_, None]
            near = self.gaps[here, at] // 4 <= distance[open_, None]
            others = self.lists[here, at]
            row, column = np.nonzero(near & ~marked[open_[:, None], others])
            point, other = open_[row], others[row, column]
            marked[point, other] = True
            found = np.full(at.shape, np.iinfo(np.int64).max)
            found[row, column] = _square(points[point] - self.book[other])
            least = found.min(1)
            other = np.where(found == least[:, None], others, entries).min(1)
            better = (least < distance[open_]) | ((least == distance[open_]) & (other < best[open_]))
            best[open_[better]], distance[open_[better]] = other[better], least[better]
            place[open_] = np.where(better, 0, place[open_] + STEP)
            open_ = open_[better | (near[:, -1] & (place[open_] < entries))]
        return best, distance


def _square(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time, with their vectors as [row, part, component]."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            some = batch.slice(at, BLOCK)
            yield some, some["vector"].flatten().to_numpy().astype(np.int64).reshape(some.num_rows, parts, -1)


def _summer(shared):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        searches = [Orchard(book) for book in books]
        totals, numbers = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, vectors in _blocks(batches, len(books)):
            for part, search in enumerate(searches):
                code, _ = search.nearest(vectors[:, part])
                np.add.at(totals[part], code, vectors[:, part])
                numbers[part] += np.bincount(code, minlength=books.shape[1])
        part, entry = np.nonzero(numbers)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(numbers[part, entry]),
             pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return add


def _coder(shared):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Orchard(book) for book in shared.value]
        for rows, vectors in _blocks(batches, len(searches)):
            found = [search.nearest(vectors[:, part]) for part, search in enumerate(searches)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], rows["label"], pa.array(list(codes), pa.list_(pa.int32())),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    return code
