"""Packing tokenised documents into training sequences of equal length.

Long documents are cut into full sequences.  What is left of them, and all
shorter documents, are spread over as few sequences as can hold them by
multiway Karmarkar-Karp differencing: the two partial partitions with the
greatest imbalance are merged again and again, the fullest parts of one with
the emptiest of the other, until one near-equal partition remains.
"""

from __future__ import annotations

import os
import re
from bisect import insort
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetline.llm.tables import read_table

#: The white space of the tokenizer's split pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No token reaches from a character into white space that follows it, so these pieces are tokenised apart.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Pieces whose ids a Python worker remembers; the memory is emptied when full.
REMEMBERED = 600_000
#: Sequences filled together, and the longest part that a remainder is cut into.
TOGETHER, SHARE = 256, 4
END = b"\0\0\0\0"


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024) -> DataFrame:
    """Deal the tokens of all documents into sequences of at most ``length`` tokens.

    Takes ``doc_id`` and ``text``; every text is tokenised whole and followed by
    id 0.  Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    Null and empty texts have the closing id alone.  Every row is packed,
    repeated ones too.  Rows are packed where they are read, without a shuffle.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        # A fixed vocabulary of a few MB, so that executors need no copy of the file.
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = _encoder(vocabulary.value), _Packer(length)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, encode(text.as_py() or "") + END)
            yield packer.rows(batch.schema.field("doc_id").type)
            id_field = batch.schema.field("doc_id").type
        if packer.waiting:
            packer.fill()
            yield packer.rows(id_field)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, data_folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 1024 byte-level BPE tokens."""
    return pack_with_bpe(read_table(spark, data_folder, "documents"), tokenizer_dir)


def pack_with_bpe(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(docs, os.path.join(folder, "byte_bpe_50k.json"))


_encoders: dict[int, object] = {}


def _encoder(vocabulary: str):
    """A function from a text to its ids as bytes; one per worker process, which keeps what it has seen."""
    key = hash(vocabulary)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)

        class Seen(dict):
            def __missing__(self, piece: str) -> bytes:
                ids = tokenizer.encode(piece, add_special_tokens=False).ids
                found = b"".join(i.to_bytes(4, "little") for i in ids)
                if len(piece) < 100:
                    if len(self) >= REMEMBERED:
                        self.clear()
                    self[piece] = found
                return found

        seen = Seen()
        _encoders[key] = lambda text: b"".join([seen[piece] for piece in PIECE.findall(text)])
    return _encoders[key]


class _Packer:
    def __init__(self, length: int):
        self.length = length
        self.sequence = TaskContext.get().partitionId() << 33
        self.waiting: list[tuple] = []
        self.tokens = 0
        self.out: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, at = len(ids) // 4, 0
        while total - at >= self.length:
            self.out.append((*self._piece(doc_id, ids, at, self.length, total), self.sequence, 0))
            self.sequence += 1
            at += self.length
        left = total - at
        parts = -(-left * SHARE // self.length)
        for i in range(parts):
            size = left // parts + (i < left % parts)
            self.waiting.append(self._piece(doc_id, ids, at, size, total))
            at += size
        self.tokens += left
        if self.tokens >= TOGETHER * self.length * 0.995:
            self.fill()

    @staticmethod
    def _piece(doc_id, ids: bytes, at: int, size: int, total: int) -> tuple:
        return doc_id, at, size, crc32(ids[4 * at : 4 * (at + size)]), total

    def fill(self) -> None:
        """Put the waiting pieces into as few sequences as differencing can fit them in."""
        number = -(-self.tokens // self.length)
        while True:
            groups = balanced([piece[2] for piece in self.waiting], number)
            if max(total for total, _ in groups) <= self.length:
                break
            number += 1
        for _, group in groups:
            offset = 0
            for i in sorted(group):
                self.out.append((*self.waiting[i], self.sequence, offset))
                offset += self.waiting[i][2]
            self.sequence += 1
        self.waiting, self.tokens = [], 0

    def rows(self, id_type: pa.DataType) -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        columns = list(zip(*self.out)) or [[]] * len(names)
        self.out = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i else id_type) for i, c in enumerate(columns)], names)


def balanced(sizes: list[int], number: int) -> list[tuple[int, list[int]]]:
    """Divide ``sizes`` into at most ``number`` groups of near-equal sums; (sum, indexes) of each."""
    members = [[i] for i in range(len(sizes))]
    # A partial partition is the ascending list of its non-empty parts, each as (sum, key into members).
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        a, b = heappop(heap)[2], heappop(heap)[2]
        if len(a) < len(b):
            a, b = b, a
        free = min(number - len(a), len(b))
        new, met = b[len(b) - free :], b[: len(b) - free]
        for (x, i), (y, j) in zip(a, reversed(met)):
            members[i] += members[j]
            new.append((x + y, i))
        a = a[len(met) :]
        if len(new) < 8:
            for part in new:
                insort(a, part)
        else:
            a = sorted(a + new)
        serial += 1
        heappush(heap, (a[0][0] - a[-1][0] if len(a) == number else -a[-1][0], serial, a))
    return [(total, members[i]) for total, i in heap[0][2]] if heap else []
