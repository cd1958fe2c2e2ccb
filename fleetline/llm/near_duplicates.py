"""Near-duplicate documents by a MinHash LSH forest.

Every document's set of word shingles gets a MinHash signature, cut into
several short sequences.  Sorting all documents by one such sequence puts
similar sets next to each other: neighbours that share a long enough prefix
are candidates.  No depth is fixed for the whole corpus.  Where a region of
the order is crowded, the nearest neighbours share longer prefixes, so the
depth follows the density, and the number of candidates stays proportional to
the number of documents however large a group of copies is.  Candidates are
confirmed on the full shingle sets before they link documents.  Where a crowded
region still holds several groups after that, the documents outside its largest
group are compared with all others of the region, block by block.

Documents with equal sets are one node throughout, so exact copies are never
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.components import components
from fleetline.llm.tables import computed_once, read_table, written
from fleetline.llm.words import mix, shingles, split_words

#: Sorted orders, hash values in each and the prefix two candidates share at least.
#: Sets of similarity 0.85 share it in no order with a chance of (1 - 0.85^4)^16, under 1 in 100,000.
ORDERS, DEPTH, PREFIX = 16, 6, 4
#: Neighbours on each side that are tried first; a region of up to this many and one has all its pairs tried.
REACH = 3
#: Shingles in one block of a crowded region, about.
BLOCK = 500_000


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are linked by similarity.

    Two documents are linked when their sets' intersection is at least
    ``percent`` hundredths of the union; groups are the connected components.
    Takes ``doc_id`` and ``text`` from ``docs`` and returns, for every row,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    the group) and ``kept`` (true for that document).

    Shorter texts have their whole word sequence as one shingle.  Null and
    blank texts have none, and rows without ``doc_id`` name no document: both
    are linked with nothing and kept.  Rows that repeat a ``doc_id`` are kept
    or dropped together.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signed = written(rows.mapInArrow(_signer(words), f"doc_id {id_type}, n_shingles long, node binary, label binary"),
                     "signatures")
    members = signed.where("doc_id IS NOT NULL AND node IS NOT NULL").select("doc_id", "node")
    candidates = written(_candidates(signed.where("doc_id IS NOT NULL")), "candidates")
    sets = written(_shingle_sets(rows, members, candidates, words), "shingle-sets")

    # Confirm each node's most promising candidate first: most pairs then lie inside one group and need no check.
    best = candidates.groupBy("b").agg(F.max_by("a", F.struct("orders", "a")).alias("a")).select("a", "b")
    links = written(_confirmed(best, sets, percent), "links")
    roots = components(links)
    rest = _between_groups(candidates.select("a", "b"), roots)
    more = written(_confirmed(rest, sets, percent), "links")
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links)
    more = written(_crowded(signed.where("doc_id IS NOT NULL"), roots, sets, percent), "links")
    if not more.isEmpty():
        roots = components(links.union(more))

    grouped = members.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = (signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
             .join(roots, "node", "left")
             .select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
             .join(least, "root", "left"))
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; columns and clean rows stay as they are."""
    dropped = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Groups among ``documents`` at a similarity of 0.85 over three-word shingles."""
    return near_duplicates(read_table(spark, data_folder, "documents"), words=3, percent=85)


def _distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each row's sorted distinct shingles end to end, their offsets and a 16-byte name of each set."""
    found, offsets = shingles(split_words(texts), size)
    sets = [np.unique(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    sets = np.concatenate([*sets, np.zeros(0, np.uint64)])
    filled = np.flatnonzero(np.diff(offsets))
    names = np.zeros((len(offsets) - 1, 2), np.uint64)
    if len(filled):
        for i, salt in enumerate((0x51ED270B, 0xC2B2AE35)):
            names[filled, i] = np.add.reduceat(mix(sets ^ np.uint64(salt)), offsets[filled])
    return sets, offsets, _binary(names, np.diff(offsets) == 0)


def _binary(rows: np.ndarray, empty: np.ndarray | None = None) -> pa.Array:
    """The bytes of each row of a matrix; null where ``empty``."""
    width = rows.dtype.itemsize * int(np.prod(rows.shape[1:]))
    values = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])
    values = values.cast(pa.binary())
    return values if empty is None else pa.compute.if_else(pa.array(empty), pa.scalar(None, pa.binary()), values)


def _signer(size: int):
    random = np.random.default_rng(11)
    odd = random.integers(0, 2**31, (ORDERS * DEPTH, 2), np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, offsets, nodes = _distinct_shingles(batch["text"], size)
            low, high = sets.astype(np.uint32), (sets >> np.uint64(32)).astype(np.uint32)
            labels = np.zeros((batch.num_rows, ORDERS * DEPTH), ">u4")
            filled = np.flatnonzero(np.diff(offsets))
            for some in np.array_split(filled, len(filled) // 128 + 1):  # few enough to stay in the processor's cache
                if len(some):
                    part = slice(offsets[some[0]], offsets[some[-1] + 1])
                    for k, (a, b) in enumerate(odd):
                        labels[some, k] = np.minimum.reduceat(low[part] * a + high[part] * b, offsets[some] - part.start)
            counts = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), nodes, _binary(labels, counts == 0)],
                ["doc_id", "n_shingles", "node", "label"])

    return sign


def _trees(signed: DataFrame, depth: int) -> DataFrame:
    """Every node's first ``depth`` hash values in each order."""
    nodes = signed.where("node IS NOT NULL").select("node", "n_shingles", "label").dropDuplicates(["node"])
    return (nodes.select(F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"), "node", "n_shingles", "label")
            .selectExpr("tree", f"substring(label, tree * {4 * DEPTH} + 1, {4 * depth}) AS label", "node", "n_shingles"))


def _candidates(signed: DataFrame) -> DataFrame:
    """Pairs of nodes (a < b) that are neighbours in some order, and in how many."""
    ordered = (_trees(signed, DEPTH).drop("n_shingles")
               # Equal labels are ordered differently in each tree, so that large groups meet ever new neighbours.
               .withColumn("tie", F.xxhash64("tree", "node")))
    found = written(
        ordered.repartitionByRange("tree", "label", "tie").sortWithinPartitions("tree", "label", "tie")
        .mapInArrow(_neighbours, "a binary, b binary, part int, tree int, prefix binary, head boolean"), "neighbours")
    # Regions that continue in the next range: the last nodes of a range meet the first ones of the next.
    edges = found.where("part IS NOT NULL")
    tails = edges.where("NOT head").select((F.col("part") + 1).alias("part"), "tree", "prefix", F.col("a").alias("x"))
    heads = edges.where("head").select("part", "tree", "prefix", F.col("a").alias("y"))
    across = tails.join(heads, ["part", "tree", "prefix"]).where("x <> y")
    return (found.where("part IS NULL").select("a", "b")
            .union(across.select(F.least("x", "y"), F.greatest("x", "y")))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from rows in sorted order, and the first and last rows of this range."""
    part = TaskContext.get().partitionId()
    names = ["a", "b", "part", "tree", "prefix", "head"]

    def ends(trees, labels, nodes, head):
        n = len(trees)
        return pa.RecordBatch.from_arrays(
            [_binary(nodes), pa.nulls(n, pa.binary()), pa.array([part] * n, pa.int32()), pa.array(trees, pa.int32()),
             _binary(labels[:, :PREFIX]), pa.array([head] * n)], names)

    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        trees = batch["tree"].to_numpy()
        labels = np.frombuffer(b"".join(batch["label"].to_pylist()), ">u4").reshape(-1, DEPTH)
        nodes = np.frombuffer(b"".join(batch["node"].to_pylist()), np.uint8).reshape(-1, 16)
        if before is None:
            yield ends(trees[:REACH], labels[:REACH], nodes[:REACH], True)
        else:
            trees, labels, nodes = (np.concatenate(x) for x in zip(before, (trees, labels, nodes)))
        old = 0 if before is None else len(before[0])
        for step in range(1, min(REACH, len(trees) - 1) + 1):
            near = (trees[step:] == trees[:-step]) & (labels[step:, :PREFIX] == labels[:-step, :PREFIX]).all(axis=1)
            later = np.flatnonzero(near) + step
            later = later[later >= old]
            x, y = nodes[later - step], nodes[later]
            order = x.view(">u8") > y.view(">u8")
            swap = np.where(x.view(">u8")[:, 0] == y.view(">u8")[:, 0], order[:, 1], order[:, 0])[:, None]
            n = len(later)
            yield pa.RecordBatch.from_arrays(
                [_binary(np.where(swap, y, x)), _binary(np.where(swap, x, y)), pa.nulls(n, pa.int32()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.bool_())], names)
        before = trees[-REACH:], labels[-REACH:], nodes[-REACH:]
    if before is not None:
        yield ends(*before, False)


def _shingle_sets(rows: DataFrame, members: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """The full shingle set of every node that has a candidate, from one document each."""
    nodes = candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = members.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(nodes, "node", "left_semi")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, offsets, names = _distinct_shingles(batch["text"], size)
            lists = pa.LargeListArray.from_arrays(offsets, sets.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([names, lists], ["node", "shingles"])

    return (rows.join(wanted.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").select("text")
            .mapInArrow(collect, "node binary, shingles array<long>").where("node IS NOT NULL"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    both = computed_once(both, shared=F.size(F.array_intersect("left", "right")), total=F.size("left") + F.size("right"))
    return both.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def _between_groups(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose nodes are not yet in one group."""
    a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    return (pairs.join(a, "a", "left").join(b, "b", "left")
            .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))


def _crowded(signed: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different groups in regions where neighbours did not meet all others.

    Both sides of the comparison are dealt into blocks, so that no task gets a
    whole region, and only links leave a task.
    """
    region = ["tree", "label"]
    rows = (_trees(signed, PREFIX).join(roots, "node", "left")
            .select(*region, "node", "n_shingles", F.coalesce("root", "node").alias("root")))
    groups = rows.groupBy(*region, "root").agg(F.count(F.lit(1)).alias("nodes"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("shingles", "root"))
    regions = (groups.groupBy(*region)
               .agg(largest.alias("main"), F.sum("shingles").alias("all"), F.sum("nodes").alias("nodes"), F.count(F.lit(1)).alias("groups"))
               .where((F.col("groups") > 1) & (F.col("nodes") > REACH + 1))
               .select(*region, F.col("main.root").alias("main"), F.ceil(F.col("all") / BLOCK).alias("columns"),
                       F.ceil((F.col("all") - F.col("main.shingles")) / BLOCK).alias("lines")))
    # A node answers in one column of blocks; one outside the largest group also asks in one line of them.
    answers = F.expr("transform(sequence(1, lines), i -> struct(i AS line, pmod(hash(node), columns) + 1 AS column, false AS asks))")
    asks = F.expr("transform(sequence(1, columns), i -> struct(pmod(hash(node), lines) + 1 AS line, i AS column, true AS asks))")
    cells = (rows.join(regions, region)
             .select(*region, "node", "root", F.explode(F.when(F.col("root") == F.col("main"), answers).otherwise(F.concat(answers, asks))).alias("cell"))
             .select(*region, "cell.*", "node", "root").join(sets, "node"))
    return cells.groupBy(*region, "line", "column").applyInArrow(_comparer(percent), "a binary, b binary")


def _comparer(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        """For every asking node one link to each other group that has a similar enough node."""
        block = block.combine_chunks()
        asks = block["asks"].to_numpy()
        nodes, roots = block["node"].to_pylist(), np.unique(block["root"].to_pylist(), return_inverse=True)[1]
        sets = [x.values.to_numpy().view(np.uint64) for x in block["shingles"]]
        answering, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        left, right = [], []
        if len(answering) and len(asking):
            sizes = np.array([len(sets[i]) for i in answering])
            starts = np.cumsum(sizes) - sizes
            known, places = np.unique(np.concatenate([sets[i] for i in answering]), return_inverse=True)
            for i in asking:
                marks = np.zeros(len(known) + 1, np.int32)
                at = np.searchsorted(known, sets[i])
                at = at[known[np.minimum(at, len(known) - 1)] == sets[i]]
                marks[at] = 1
                shared = np.add.reduceat(marks[places], starts)
                alike = shared * 100 >= (sizes + len(sets[i]) - shared) * percent
                found = answering[alike & (roots[answering] != roots[i])]
                for j in found[np.unique(roots[found], return_index=True)[1]]:
                    left.append(nodes[i])
                    right.append(nodes[j])
        return pa.table({"a": pa.array(left, pa.binary()), "b": pa.array(right, pa.binary())})

    return compare
