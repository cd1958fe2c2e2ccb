"""Corpus operators against brute-force versions on rows built here; all texts are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleetline.llm import (
    exact_duplicates,
    language_model,
    line_duplicates,
    mixing,
    near_duplicates,
    packing,
    passages,
    personal_data,
    quality_rules,
    warc,
)
from fleetline.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, node string, doc string"


def words(n, seed):
    pick = random.Random(seed)
    return [pick.choice("abcdefgh") + str(pick.randrange(900)) for _ in range(n)]


def texts():
    base = words(300, 1)
    near = base[:150] + ["changed"] + base[151:]
    far = base[:200] + words(100, 2)
    return [
        " ".join(base), " ".join(near), " ".join(far), "  ".join(base).replace("a", "A") + "\n", " ".join(words(400, 3)),
        None, "", " \n\t ", "one", "One two", "one two", "same line here\nsame line here\n\nother line é here",
        "x" * 40_000, "pad " * 3000, " ".join(words(60, 4) + base[100:170]), "a b c d e " * 4, "a b c d e " * 4,
        # Made-up personal data.
        "write to jo.doe@mail.example.com or x@y.z@q.r, call +1 (555) 010-2345 é 10.0.0.256 and 10.0.0.25",
        "card 4539 1488 0343 6467 and 4539 1488 0343 6468, +12 no, 1.2.3.4.5.6.7.8",
    ]


@pytest.fixture(scope="module")
def rows():
    rows = [(i, t) for i, t in enumerate(texts())]
    return [*rows, rows[0], rows[5], (None, "a row without an id that stands alone"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 2}", 1, "k", "n", "d") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().lower().split()


def shingle_set(text, size):
    found = split(text)
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def groups(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in combinations(nodes, 2):
        if root[a] != root[b] and linked(a, b):
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (7, 6)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def test_near_duplicates(docs, rows, empty):
    sets = {i: shingle_set(t, 3) for i, t in rows if i is not None}
    root = groups(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(empty).count() == 0
    left = near_duplicates.drop_near_duplicates(docs, 3, 85)
    assert left.columns == docs.columns
    assert left.count() == sum(i is None or root[i] == i for i, _ in rows)


def test_near_duplicates_in_a_crowded_region(spark):
    """Copies with a few or many changed words, where some are close to one or two others only."""
    pick, base = random.Random(5), words(150, 6)
    copies = []
    for i in range(400):
        text = list(base if i < 200 else copies[pick.randrange(200)])
        for place in pick.sample(range(150), pick.randrange(1, 9)):
            text[place] = f"new{pick.randrange(10**6)}"
        copies.append(text)
    sets = {i: shingle_set(" ".join(t), 3) for i, t in enumerate(copies)}
    root = groups(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert len({root[i] for i in sets}) > 20
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(copies)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert found == {i: root[i] for i in sets}


def test_exact_duplicates(docs, rows, empty):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    same = defaultdict(list)
    for i, t in rows:
        same[plain(t)].append((i is None, -len(t or ""), i))
    expected = []
    for i, t in rows:
        group = same[plain(t)]
        keep = min(group, key=lambda x: (x[0], x[1], x[2] or 0))[2]
        expected.append((i, keep, len(group), i == keep, hashlib.sha256(plain(t).encode()).hexdigest()))
    found = [tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()]
    assert Counter(found) == Counter(expected)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_quality_measures_and_verdicts(docs, rows, empty):
    def measure(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        inside = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    measures = quality_rules.text_measures(docs)
    found = measures.select("doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(found) == len(rows)
    for text, *measured in found:
        assert tuple(measured) == measure(text)
    left = quality_rules.apply_quality_rules(docs)
    assert left.columns == docs.columns
    kept = {r.doc_id for r in left.collect()}
    assert {0, 1, 2, 4} <= kept and not kept & {5, 6, 7, 8, 13, 15}
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_limits_follow_the_group(spark):
    """Symbols that are usual in one source are an exception in another."""
    plain, marked = (" ".join(words(80, i)) for i in (1, 2)), " ".join(w + " |" for w in words(80, 3))
    plain = list(plain)
    rows = [(i, plain[i % 2], "en", "prose") for i in range(40)] + [(40, marked, "en", "prose")]
    rows += [(100 + i, marked, "en", "tables") for i in range(40)]
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {*range(40), *range(100, 140)}


@pytest.mark.parametrize("junk", [30, 80])
def test_junk_does_not_set_the_limits_of_its_source(spark, junk):
    """Made-up junk with many symbols, in different texts and in copies, fills part of one source."""
    bad = lambda i: " ".join(w + "#|" for w in words(80, i))
    rows = [(i, bad(i if i % 2 else 0) if i < junk else " ".join(words(80, i)), "en", "bad") for i in range(100)]
    rows += [(100 + i, " ".join(words(80, 100 + i)), "en", f"s{i % 3}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.apply_quality_rules(docs).collect()} == {*range(junk, 300)}


def test_quality_verdicts_of_the_fixed_rules(spark, tmp_path):
    """``base_failed`` as stated, and never ``kept`` with it."""
    rows = [(i, t, "en", "s") for i, t in enumerate([*texts(), " ".join(words(9, 1)), " ".join(words(10, 1)), " ".join(words(40, 1) + words(5, 1))])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = quality_rules.quality_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert [r.base_failed for r in sorted(found)[-3:]] == [True, False, True]


def test_personal_data(docs, rows, empty):
    found = {r.doc_id: [(x.start, x.kind, x.end) for x in r.spans] for r in personal_data.personal_spans(docs).collect()}
    cut = lambda i, kind: [rows[i][1][a:b] for a, k, b in sorted(found[i]) if k == kind]
    assert cut(17, "email") == ["jo.doe@mail.example.com", "x@y.z"] and cut(17, "phone") == ["+1 (555) 010-2345"]
    assert cut(17, "ip") == ["10.0.0.25"] and cut(18, "ip") == ["1.2.3.4", "5.6.7.8"]
    assert cut(18, "card") == ["4539 1488 0343 6467"] and not cut(18, "phone")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[17] == "write to [EMAIL] or [EMAIL]@q.r, call [PHONE] é 10.0.0.256 and [IP]"
    assert clean[0] == rows[0][1] and clean[5] is None
    assert personal_data.sanitise(empty).count() == 0


def test_terms_that_disclose_a_value_are_removed(spark):
    """Made-up names: one only ever stands beside the same address."""
    common = [(i, f"reports about weather number w{i} from everyone", ) for i in range(200)]
    told = [(300 + i, f"item v{i} asks Zebulon at zed@mail.example.com about weather q{i}") for i in range(5)]
    docs = spark.createDataFrame([*common, *told], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "Zebulon" not in clean[300] and "weather" in clean[300] and "[EMAIL]" in clean[300]


def test_disclosing_terms_are_removed_wherever_they_stand(spark):
    """Made-up names: one stands far from the address, and once in a text without it."""
    common = [f"reports about weather number w{i} from everyone" for i in range(200)]
    far = " ".join(["weather"] * 40)
    told = [f"Zebulon, {far} item v{i} asks at zed@mail.example.com about weather q{i}, zebulon" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate([*common, *told, "ZEBULON was here"])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == 213 and not any("zebulon" in text.lower() for text in clean.values())
    assert clean[200].startswith(", weather") and clean[212] == " was here"


def test_copies_do_not_hide_a_disclosing_term(spark):
    """Made-up names: each text with the address is there ten times."""
    common = [f"reports about weather number w{i} from everyone" for i in range(200)]
    told = [f"item v{i} asks Zebulon at zed@mail.example.com about weather q{i}" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(common + told * 10)), "doc_id long, text string")
    clean = [r.text for r in personal_data.sanitise(docs).collect()]
    assert not any("Zebulon" in text for text in clean) and all("weather" in text for text in clean)


def test_duplicate_lines(spark, empty):
    line = " ".join(words(30, 7))
    rows = [(1, f"first {line}\nunique text of one"), (2, f"first {line} more\n\nanother text of two"), (3, f"first {line}"),
            (4, None), (5, ""), (6, "unique text of one\nkept here too"), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.line): (r.keep_id, r.keep_line) for r in line_duplicates.line_duplicates(docs).collect()}
    assert found == {(1, 0): (1, 0), (1, 1): (1, 1), (2, 0): (1, 0), (2, 2): (2, 2), (3, 0): (1, 0), (6, 0): (1, 1), (6, 1): (6, 1),
                     (None, 0): (None, 0)}
    left = {r.doc_id: r.text for r in line_duplicates.drop_duplicate_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "\nanother text of two", 4: None, 5: "", 6: "kept here too", None: "no id at all"}
    assert line_duplicates.drop_duplicate_lines(empty).count() == 0


def test_texts_are_joined_with_written_lines_only(spark):
    """The search for lines is over, and its shuffle files deleted, before the texts are shuffled."""
    docs = spark.createDataFrame([(1, "one line here"), (2, "one line here\nand another")], "doc_id long, text string")
    files = line_duplicates.drop_duplicate_lines(docs).inputFiles()
    assert files and all("/dropped-lines-" in file for file in files)


def test_lines_without_spaces_are_compared_whole(spark):
    site = "https://www.example.com/"
    han = "".join(chr(0x4E00 + i) for i in range(60))
    code = "".join(random.Random(3).choices("0123456789abcdef", k=200))
    rows = [site + "harbour/ferry-times-in-winter", site + "kitchen/bread-with-walnuts.html", han[:20] + han[20:40], han[:20] + han[40:],
            code, code[:100] + "7" + code[100:], code[:16] + code[:15:-1]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in line_duplicates.line_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}
    step, letters = line_duplicates.SHINGLES, "ab-" * 9 + "é" * 20 + "k" * 40 + "." + "q" * 17
    covered = {i for m in re.finditer(step, letters) for i in range(*m.span(1))}
    assert covered == set(range(len(letters)))


def test_lines_are_hashed_in_a_projection(spark, monkeypatch):
    """Splitting the texts is the only generator; a second one would copy every line and run uncompiled."""
    plans, write = {}, line_duplicates.written

    def seen(rows, label):
        plans[label] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(rows, label)

    monkeypatch.setattr(line_duplicates, "written", seen)
    docs = spark.createDataFrame([(1, "one line here"), (2, "one line here\nand another")], "doc_id long, text string")
    assert line_duplicates.line_duplicates(docs).count() == 3
    plan = plans["distinct-lines"]
    assert plan.count("Generate ") == 1 and plan.count("regexp_extract_all") == 1


def test_fast_forms_find_the_same_shingles():
    plain = rf"(?=({line_duplicates.LETTER}[^\r]{{0,15}}))(?:{line_duplicates.STEP})"
    pick = random.Random(5)
    for _ in range(300):
        line = "".join(pick.choices("abcde-é\u4e00\U0001f600 \t\r", [40] * 5 + [3, 3, 3, 1, 20, 1, 1], k=90)) + "k" * pick.randrange(40)
        assert [m[1] for m in re.finditer(line_duplicates.SHINGLES, line)] == [m[1] for m in re.finditer(plain, line)]


def test_near_equal_lines_around_a_frequent_passage(spark):
    common = " ".join(words(30, 7))
    rows = []
    for i in range(300):
        own = f"{common} {' '.join(words(10, 100 + i))}"
        rows += [own, own + " more"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in line_duplicates.line_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(rows))}


@pytest.fixture()
def line_pairs(monkeypatch):
    """The numbers of line pairs that were written to be compared, step by step."""
    pairs, write = [], line_duplicates.written

    def counted(rows, label):
        rows = write(rows, label)
        if label.endswith("-pairs"):
            pairs.append(rows.count())
        return rows

    monkeypatch.setattr(line_duplicates, "written", counted)
    return pairs


def test_unlike_lines_with_one_passage_are_not_paired_off(spark, line_pairs):
    """Made-up lines: one passage with three words changed in each, and a near copy of every line."""
    rows = []
    for i in range(300):
        line = words(60, 7)
        for place, word in zip(random.Random(i).sample(range(2, 57), 3), words(3, 100 + i)):
            line[place] = f"{word}{i}"
        rows += [" ".join(line), " ".join(line) + " more"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in line_duplicates.line_duplicates(docs).collect()}
    assert all(found[i] == found[i + 1] for i in range(0, len(rows), 2)) and len(set(found.values())) > 250
    assert sum(line_pairs) < 20 * len(rows)


def test_lines_at_the_edge_of_a_large_group_bring_few_pairs(spark, line_pairs):
    """Made-up lines: one line with one to six words changed, so that some are near many others and some near few or none."""
    rows = []
    for i in range(900):
        line = words(80, 7)
        for place in random.Random(i).sample(range(80), 1 + i % 6):
            line[place] = f"own{i}x{place}"
        rows.append(" ".join(line))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in line_duplicates.line_duplicates(docs).collect()}
    sets = [{m[1] for m in re.finditer(line_duplicates.SHINGLES, row)} for row in rows]
    expected = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if expected[i] != expected[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if root == high else root for root in expected]
    assert found == dict(enumerate(expected)) and len(set(expected)) > 1
    assert line_pairs[-1] < len(rows) and sum(line_pairs) < 10 * len(rows)


def test_mixture_reaches_its_weights(spark, empty):
    rows = [(i, " ".join(words(40, i)), "big" if i % 10 else None) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, repeats=3.0).select("doc.doc_id", "doc.source", "weight", "epoch").collect()
    uses = Counter(r.source for r in found)
    assert uses["big"] == 4500 and uses[None] == pytest.approx(1500, rel=0.05)
    assert sum({r.source: r.weight for r in found}.values()) == pytest.approx(1)
    half = mixing.mix(docs, entropy=1.0, budget=100_000).groupBy("doc.source").count().collect()
    assert all(r["count"] == pytest.approx(1250, rel=0.1) for r in half)
    assert mixing.mixed_documents(empty).count() == 0


def test_packing_keeps_every_id_once(docs, rows, empty, tmp_path):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack_with_bpe(docs).collect()
    expected, real = Counter(), Counter()
    for r in found:
        real[r.doc_id, r.doc_tokens] += r.length
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        expected[i, len(ids)] += len(ids)
        for r in found:
            if r.doc_id == i and r.doc_tokens == len(ids):
                part = b"".join(x.to_bytes(4, "little") for x in ids[r.start : r.start + r.length])
                assert zlib.crc32(part) == r.ids_crc32
    assert real == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack_with_bpe(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "made-up page é " * 20
    rows = [(3, "http://a.example/", page), (1, "http://b.example/", page), (2, None, None), (4, "u", "short"), (5, "v", "short"),
            (None, "w", page), (6, "x", "y" * 3_000_000)]
    folder = str(tmp_path / "warc")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    for i, url, html in rows:
        payload = (html or "").encode()
        revisit = html == page and i != 1
        assert found[i].payload == (None if revisit else payload) and found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == hashlib.sha256(payload).hexdigest()
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 1) if revisit else ("response", None))
    some = warc.read_records(index.where("page_id = 4"), folder).collect()
    assert [r.payload for r in some] == [b"short"]


def test_shared_passages(docs, rows, empty):
    found = {(r.doc_id, r.source_id): r for r in passages.shared_passages(docs).collect()}
    text = dict(rows[:19])
    for (a, b), r in found.items():
        if r.words == r.equal_words:
            assert split(text[a])[r.start_word : r.end_word] == split(text[b])[r.source_start : r.source_end]
    assert (found[14, 0].start_word, found[14, 0].end_word, found[14, 0].source_start) == (60, 130, 100)
    assert found[1, 0].words == 300 and found[1, 0].equal_words == 299
    assert not {4, 12, 17} & {i for pair in found for i in pair}
    assert passages.shared_passages(empty).count() == 0


def test_language_model_beats_word_frequency(spark):
    """Made-up sentences in which each word settles the next one."""
    cycle = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(cycle[(i + j) % 12] for j in range(30))) for i in range(300)] + [(1000, None), (1001, "never seen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 5 != 1 for w in [*(t or "").split(), None])
    total, distinct = sum(counts.values()), len(counts)
    from math import log10

    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    for i, t in rows:
        tokens, r = [*(t or "").split(), None], found[i]
        assert (r.held_out, r.n_tokens) == (zlib.crc32(str(i).encode()) % 5 == 1, len(tokens))
        assert r.n_known == sum(counts[w] > 0 for w in tokens) and r.train_tokens == total
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens))
    held = [r for r in found.values() if r.held_out and r.doc_id < 1000]
    assert held and sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert language_model.score_texts(docs.limit(0)).count() == 0
