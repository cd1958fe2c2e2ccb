"""Spelling variants against a version that compares every pair of words; all words are made up."""

import random
import re
import zlib
from collections import Counter

from fleetline.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def expected(counts, ratio=5):
    form, links = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word], links[word] = (best if best is not None and counts[best] >= ratio * n else None), len(others)
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, form[word], root, n, links[word], form[word] and counts[form[word]]))
    return rows


def test_variants_of_random_words(spark):
    pick = random.Random(7)
    words = {"".join(pick.choices("abcé", k=pick.randrange(5, 9))) for _ in range(500)}
    for word in list(words)[:150]:
        at = pick.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "z" + word[at + 1:], word[:at] + word[at] + word[at:]}
    counts = {w: 5 ** pick.randrange(1, 7) for w in sorted(words)} | {"a": 9, "ab": 50, "": 3, "x" * 3000: 5, "x" * 2999: 30}
    table = spark.createDataFrame([(w, n, "k") for w, n in counts.items()] + [(None, 4, "k")], "word string, n long, key string")
    found = spelling.spelling_variants(table).collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == expected(counts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_counted_words(spark):
    pick = random.Random(8)
    words = ["Garden", "gardens", "ÉTUDES", "études", "short", "wörter7wörter", "a×b÷cdef", "x" * 5000]
    texts = [(i, " ".join(pick.choices(words, k=40))) for i in range(300)] + [(1, "garden"), (None, "garden " * 3), (2, None), (3, "")]
    counts = Counter()
    for doc, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            chance = None if doc is None else zlib.crc32(f"{doc}:{run}".encode())
            if chance is not None and chance % 199 == 0:
                run = run[: chance % len(run)] + run[chance % len(run) + 1:]
            counts[run] += 1
    docs = spark.createDataFrame([(i, t, 0, "r") for i, t in texts], "doc_id long, text string, n int, run string")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert any(w not in [x.lower() for x in words] for w in found if len(w) < 5000)
