"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its shingles (runs of ``SHINGLE`` words). The join
grows independent trees. In each, documents descend by minwise-selected
shingles, so two documents share a node with a probability that is their
similarity, once per shingle. Nodes with few documents are compared
exhaustively; large ones branch again. No two trees use the same order, and
they branch only as far as two documents at the threshold still share a last
node of some tree with a probability of ``RECALL``. What is large even there
is compared exhaustively too, in blocks.

Three things keep large groups of copies cheap without losing a link:

* texts with equal sets form one class, and only its first document joins;
* in a large node each document is checked against a leader, a document that
  resembles most of them, which links most of a group in one pass;
* documents that are already connected need no comparison. A node's size is
  the number of its pairs that are not, and without such it is finished.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import hashed_words, map_batches, mixed, raw_texts, sized, spaced_words, stored
from windowmart.llm.components import components

SHINGLE = 3
SKETCH = 64
RECALL = 0.99
# Nodes are compared in blocks of about so many bytes of shingles.
BLOCK_BYTES = 16_000_000
_rng = np.random.default_rng(20_240_601)
_FACTORS = _rng.integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct 64-bit codes of all runs of ``size`` words.

    A text with fewer words is one run; one without words has none.
    """
    if not len(codes):
        return codes
    n = min(size, len(codes))
    runs = np.full(len(codes) - n + 1, n, np.uint64)
    for k in range(n):
        runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - n + 1 + k])
    return np.unique(runs)


def sketch(found: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH`` random orders, (a part of) the first shingle."""
    least = np.full(SKETCH, 2**64 - 1, np.uint64)
    for k in range(0, len(found), 4096):
        least = np.minimum(least, (found[k : k + 4096, None] * _FACTORS).min(0))
    return mixed(least).astype(np.uint32)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    codes = hashed_words()

    def transform(batch: pa.RecordBatch):
        sets = [shingles(codes.array(spaced_words(t)), size) for t in raw_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "sketch"],
        )

    return map_batches(docs, transform, "doc_id bigint, n_shingles bigint, set_key binary, sketch binary")


def _least(threshold: float) -> float:
    """Four standard deviations below the expected number of places where sketches of linked sets agree."""
    return SKETCH * threshold - 4 * (SKETCH * threshold * (1 - threshold)) ** 0.5


def _alike(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Drop pairs whose sketches agree in far fewer places than linked sets would."""
    least = _least(threshold)

    def transform(batch: pa.RecordBatch):
        left, right = (
            np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, SKETCH) for k in (2, 3)
        )
        keep = pa.array((left == right).sum(1) >= least)
        yield batch.select(["a", "b"]).filter(keep)

    a = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x"))
    b = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y"))
    return map_batches(pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y"), transform, "a bigint, b bigint")


def _full_sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, members`` with all shingles of the documents whose ids are in ``ids``."""
    ids = stored(ids.distinct(), "ids")
    codes = hashed_words()

    def sets(batch: pa.RecordBatch):
        found = [shingles(codes.array(spaced_words(t)), size).tobytes() for t in raw_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "members"])

    return stored(map_batches(docs.join(sized(ids), "doc_id", "left_semi"), sets, "doc_id bigint, members binary"), "sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def compare(batch: pa.RecordBatch):
        keep = []
        for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            left, right = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([left, right]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, size)
    a = full.select(F.col("doc_id").alias("a"), F.col("members").alias("x"))
    b = full.select(F.col("doc_id").alias("b"), F.col("members").alias("y"))
    return map_batches(pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y"), compare, "a bigint, b bigint")


def _depth(threshold: float, trees: int) -> int:
    """How many orders each tree may branch by for ``RECALL`` at the threshold."""
    depth = SKETCH // trees
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < RECALL:
        depth -= 1
    return depth


def _descend(docs: DataFrame, orders: range, depth: int) -> DataFrame:
    """Send each document on by the shingles that ``orders``, of the ``depth`` orders of its tree, select.

    ``docs`` has ``doc_id, sketch, tree, node``.
    """
    chosen = [F.substring("sketch", (F.col("tree") * depth + k) * 4 + 1, F.lit(4)) for k in orders]
    return docs.select("doc_id", "tree", F.xxhash64("tree", "node", *chosen).alias("node"))


def _grouped(nodes: DataFrame, group: DataFrame | None) -> DataFrame:
    """Add ``grp``, the component that each document has so far."""
    if group is None:
        return nodes.select("doc_id", "tree", "node", F.col("doc_id").alias("grp"))
    known = group.select(F.col("node").alias("doc_id"), "component")
    return nodes.join(known, "doc_id", "left").select(
        "doc_id", "tree", "node", F.coalesce("component", "doc_id").alias("grp")
    )


def _open(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes that hold documents of several components.

    Adds ``pairs``, the number of pairs not connected yet, and a ``leader``
    with its component ``top``. A leader is a central document, one whose nodes
    in all trees are large: it resembles most of a group. The first
    leaders are the same in every tree; later ones vary.
    """
    key = ["tree", "node"]
    sizes = nodes.groupBy(*key).agg(F.count(F.lit(1)).alias("size"))
    central = nodes.join(sizes, key).groupBy("doc_id").agg(F.floor(8 * F.log2(F.sum("size"))).alias("central"))
    order = F.xxhash64("doc_id", F.lit(level), *(["tree"] if level else []))
    parts = nodes.join(central, "doc_id").groupBy(*key, "grp").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("central", order.alias("order"), "doc_id")).alias("one")
    )
    found = parts.groupBy(*key).agg(
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
        F.max(F.struct("one", "grp")).alias("best"),
    )
    found = found.where("pairs > 0").select(
        *key, "pairs", F.col("best.one.doc_id").alias("leader"), F.col("best.grp").alias("top")
    )
    return stored(nodes.join(found, key), "nodes")


def _led(nodes: DataFrame) -> DataFrame:
    """Each document with the leader of its node, unless they are connected."""
    pairs = nodes.where("grp != top")
    return pairs.select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b"))


def _within(nodes: DataFrame) -> DataFrame:
    """All pairs of a node that are not connected yet."""
    a = nodes.select("tree", "node", F.col("doc_id").alias("a"), F.col("grp").alias("grp_a"))
    b = nodes.select("tree", "node", F.col("doc_id").alias("b"), F.col("grp").alias("grp_b"))
    return a.join(b, ["tree", "node"]).where("a < b and grp_a != grp_b").select("a", "b")


def _connecting(nodes: DataFrame, sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all similar documents of each node, whatever its size.

    Every pair that is not connected yet is judged, by sketches and then on
    the full sets. Blocks of documents meet in pairs, each in a task of its
    own, and only links between what was still apart are returned.
    """
    least = _least(percent / 100)

    def connect(unit: pa.Table) -> pa.Table:
        ids, block = unit["doc_id"].to_numpy(), unit["block"].to_numpy()
        group = unit["grp"].to_numpy().copy()
        same_block = unit["first"][0].as_py() == unit["second"][0].as_py()
        marks = np.frombuffer(b"".join(unit["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
        # A byte of each place tells enough here.
        marks = np.ascontiguousarray(marks.astype(np.uint8).T)
        sizes = np.array([len(m) // 8 for m in unit["members"].to_pylist()])
        flat = np.frombuffer(b"".join(unit["members"].to_pylist()), np.uint64)
        known, flat = np.unique(flat, return_inverse=True)
        sets = np.split(flat, np.cumsum(sizes)[:-1])
        own = np.zeros(len(known), bool)
        links = []
        for k in range(1, len(ids)):
            apart = group[:k] != group[k]
            if not same_block:
                apart &= block[:k] != block[k]
            if not apart.any():
                continue
            agree = (marks[:, :k] == marks[:, k : k + 1]).view(np.uint8).sum(0, dtype=np.uint8)
            near = np.flatnonzero(apart & (agree >= least))
            near = near[np.argsort(-agree[near].astype(int), kind="stable")]
            own[sets[k]] = True
            # The likeliest first: one link spares the rest of its group.
            step = 1
            while len(near):
                now, near = near[:step], near[step:]
                ends = np.cumsum(sizes[now])
                shared = np.add.reduceat(own[np.concatenate([sets[j] for j in now])], ends - sizes[now], dtype=np.int64)
                for j in now[100 * shared >= percent * (sizes[now] + sizes[k] - shared)]:
                    if group[j] != group[k]:
                        links.append((ids[j], ids[k]))
                        group[group == group[j]] = group[k]
                near = near[group[near] != group[k]]
                step = min(4 * step, 1024)
            own[sets[k]] = False
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # Another row with the same id may have no words.
    full = _full_sets(nodes.select("doc_id"), docs, size).where("length(members) > 0").join(sketches, "doc_id")
    lengths = nodes.join(full.select("doc_id", F.length("members").alias("bytes")), "doc_id")
    blocks = lengths.groupBy("tree", "node").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks"))
    placed = nodes.join(blocks, ["tree", "node"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    units = placed.select("doc_id", "grp", "tree", "node", "block", other.alias("other")).select(
        "doc_id", "grp", "tree", "node", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    return units.join(full, "doc_id").groupBy("tree", "node", "first", "second").applyInArrow(connect, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    trees: int = 12,
    node_pairs: int = 300,
) -> DataFrame:
    """Group documents that similar texts connect.

    Two of ``docs`` (``doc_id, text``) are linked when the intersection of
    their shingle sets is at least ``percent`` % of the union. Returns
    ``doc_id, n_shingles, component_id, kept`` for each input row:
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks the document that bears it.

    Null, empty and blank texts have no shingles and link with nothing. Rows
    that share a ``doc_id`` are each judged by their own text. A row without
    ``doc_id`` has no component and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    every = stored(_sketches(docs, shingle_words), "sketches")
    # Equal sets have equal sketches.
    classes = stored(
        every.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min("sketch").alias("sketch")),
        "classes",
    )
    sketches = classes.groupBy("doc_id").agg(F.min("sketch").alias("sketch"))
    roots = classes.select(
        "doc_id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(0).alias("node")
    )

    tried = links = group = None

    def compare(pairs: DataFrame) -> None:
        """Confirm the likely pairs among those not tried yet, and connect them."""
        nonlocal tried, links, group
        pairs = pairs.distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(_alike(pairs, sketches, percent / 100), "pairs")
        if pairs.isEmpty():
            return
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = stored(_confirmed(pairs, docs, shingle_words, percent), "confirmed")
        links = found if links is None else links.unionByName(found)
        group = components(links)

    depth = _depth(percent / 100, trees)
    nodes = _descend(roots, range(1), depth)
    compare(_led(_open(_grouped(nodes, None), 0)))
    for level in (1, 2):
        nodes = _open(_grouped(nodes, group), level)
        if nodes.isEmpty():
            break
        # Deeper nodes are fewer and their pairs likelier, so they may be larger.
        few = F.col("pairs") <= node_pairs * 4 ** (level - 1)
        small, large = nodes.where(few), nodes.where(~few)
        compare(_within(small).unionByName(_led(large)))
        nodes = large.select("doc_id", "tree", "node")
        if level == 1:
            nodes = _descend(nodes.join(sketches, "doc_id"), range(1, depth), depth)
    else:
        nodes = _open(_grouped(nodes, group), 3)
        if not nodes.isEmpty():
            found = stored(_connecting(nodes, sketches, docs, shingle_words, percent), "confirmed")
            group = components(found if links is None else links.unionByName(found))

    labels = classes.select("set_key", "doc_id")
    if group is not None:
        labels = labels.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "set_key", F.coalesce("component", "doc_id").alias("component")
        )
    else:
        labels = labels.withColumnRenamed("doc_id", "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return every.join(labels, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def keep_one(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay. Rows that share a ``doc_id`` are documents of their own,
    unless they have the same text, of which one stays. Rows without ``doc_id``
    and texts without words are kept.
    """
    names = docs.columns
    repeated = stored(
        docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "ids"
    )
    keyed = docs.withColumn("row_key", F.col("doc_id").cast("bigint"))
    if not repeated.isEmpty():
        known = sized(repeated)
        own_key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
        apart = docs.join(known, "doc_id", "left_semi").withColumn("row_key", own_key).dropDuplicates(["row_key"])
        # One text of each id goes by the id itself.
        first = stored(apart.groupBy("doc_id").agg(F.min("row_key").alias("first")), "ids")
        apart = apart.join(sized(first), "doc_id").withColumn(
            "row_key", F.when(F.col("row_key") == F.col("first"), F.col("doc_id").cast("bigint")).otherwise(F.col("row_key"))
        )
        apart = apart.select(keyed.columns)
        keyed = stored(keyed.join(known, "doc_id", "left_anti").unionByName(apart), "documents")
    found = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), percent, shingle_words)
    gone = stored(found.where(~F.col("kept")).select(F.col("doc_id").alias("row_key")), "ids")
    return keyed.join(sized(gone), "row_key", "left_anti").select(names)
