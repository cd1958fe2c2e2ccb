"""Language identification: the forward pass against listed segmentations, and held-out accuracy on made-up languages."""

import os
import random
import zlib

import numpy as np
import pytest

from fleetline.llm import languages

SCHEMA = "doc_id long, text string, lang string, source string, lang_pred string, piece int"
#: Made-up syllables of three languages that share some.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ten", "ra"], "bb": ["ka", "sch", "ün", "ten", "or"], "cc": ["мо", "ре", "ka", "да", "ни"]}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], languages.VOCABULARY)


def ways(word, pieces):
    """Every way to cut a word into pieces."""
    if not word:
        yield []
    for n in range(1, min(len(word), languages.LONGEST_PIECE) + 1):
        piece = int.from_bytes(word[:n], "little")
        if piece in pieces:
            for rest in ways(word[n:], pieces):
                yield [pieces[piece], *rest]


def test_forward_pass_sums_all_segmentations(vocabulary):
    numbers = languages.read_pieces(vocabulary)
    pieces = {int(p): i for i, p in enumerate(numbers)}
    chances = np.random.default_rng(1).random((len(numbers) + 1, 2))
    chances[-1] = 0
    words = ["the", "a", "straße", "international"]
    text = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    starts = np.array([0, *ends[:-1]])
    segments = languages.Segments(text, starts, ends, numbers)
    cuts = [list(ways(b" " + w.encode(), pieces)) for w in words]
    assert np.allclose(segments.totals(chances), [sum(chances[way].prod(0) for way in word) for word in cuts])
    counts = np.zeros((len(words), len(numbers)))
    np.add.at(counts, segments.expected()[:2], segments.expected()[2])
    for word, found in zip(cuts, counts):
        weights = np.array([1e-4 ** len(way) for way in word])
        want = np.zeros(len(numbers))
        for way, weight in zip(word, weights / weights.sum()):
            np.add.at(want, way, weight)
        assert np.allclose(found, want)


def test_held_out_texts(spark, vocabulary):
    pick = random.Random(3)
    rows = []
    for i in range(600):
        lang = pick.choice(list(SYLLABLES))
        text = " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 5))) for _ in range(pick.randrange(5, 60)))
        rows.append((i, text, lang))
    odd = [(601, None, "aa"), (602, "", "aa"), (603, " 12 — 7!", "bb"), (604, "ka" * 30_000, "aa"), (604, "ka" * 30_000, "aa"),
           (None, "мо", "cc"), (605, "мореда", None), (606, "море\n" * 20_000, None)]
    docs = spark.createDataFrame([(*r, "s", "x", 1) for r in rows + odd], SCHEMA)
    found = languages.identify_languages(docs, vocabulary).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: lang for i, _, lang in rows}
    held = [r for r in found if r.doc_id in truth and r.held_out]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert len(held) > 80 and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.99 * len(held)
    assert all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert by_id[601] == by_id[602] == by_id[603] == ("und", 0.0)
    assert by_id[605][0] == by_id[606][0] == by_id[None][0] == "cc"


def test_without_labels_or_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "ka lo", None, "s", "x", 1)], SCHEMA)
    assert [tuple(r)[2:] for r in languages.identify_languages(docs, vocabulary).collect()] == [("und", 0.0)]
    assert languages.identify_languages(docs.limit(0), vocabulary).count() == 0
