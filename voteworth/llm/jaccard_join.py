"""Near-duplicate documents by an n-gram Jaccard join with PartEnum signatures.

Sets of at least 80 % Jaccard similarity differ in few shingles compared with
their size. Within a band of sizes that bound is one number, k. All possible
shingles are dealt into partitions of three parts; sets that differ in at most k
places differ in at most one place of some partition, and so agree on two of its
parts. A signature is what a set holds in two parts of a partition, for every
partition and every choice of two parts.

Documents with equal sets are one node. Documents that share a signature are
candidates. Few members are all compared; in a larger group each member is
compared with the one that shares the most signatures, the centre of a cloud of
copies. That links most of a cloud. Where members of a group are still in
different components, every such pair is then judged by sketches that bound its
similarity from above, and the pairs that may be similar are compared, nearest
first, until none is left unchecked between two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voteworth.llm.components import components
from voteworth.llm.groups import rows_with_company
from voteworth.llm.native import sent_if_small
from voteworth.llm.words import mixed, shingle_hashes, text_chunks, word_bounds, word_hashes
from voteworth.workspace import freeze

WIDTH = 5
#: Similarity as a fraction of whole numbers, so that the bound is exact.
LEAST_SHARED, OF_UNION = 80, 100
BAND_RATIO = 2
#: Partitions beyond the k // 2 + 1 that the bound needs, for those with two empty parts.
SPARE = 0.08
#: Partitions whose signatures are used. At 80 % similarity each one agrees with a
#: chance of 0.46, so all of them fail in fewer than 1 of a million cases. Sets of
#: up to about 200 shingles need no more partitions.
MOST_PARTITIONS = 24
#: In smaller sets, two parts of a partition are often both empty and tell nothing. Sets
#: of up to so many shingles therefore have signatures of their own as well.
SMALL_SET = 25
#: Groups of up to so many nodes are compared completely at once.
SMALL_GROUP = 4
#: Bits of a sketch. Each tells whether a set has an odd number of shingles there, so
#: two sets differ in at least as many shingles as their sketches differ in bits.
SKETCH_BITS = 1024
#: Partners that a node is compared with in the first round after the centres, and the growth with each round.
FIRST_PARTNERS, MORE_PARTNERS = 4, 16
#: Members of a group in one block. A task compares two blocks at a time.
BLOCK = 20_000
#: Pairs of sketches that are compared at a time.
SKETCH_PAIRS = 1 << 16


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for texts in text_chunks(column):
        starts, ends, first = word_bounds(texts)
        words = word_hashes(texts, starts, ends)
        for k in range(len(texts)):
            yield texts.first_row + k, np.unique(shingle_hashes(words[first[k] : first[k + 1]], width))


def set_key(shingles: np.ndarray) -> int:
    """One number for a set: equal sets have equal keys."""
    order = np.arange(1, len(shingles) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mixed(shingles ^ mixed(order)).sum().astype(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def band_of(size: int) -> int:
    return int(np.log2(size) / np.log2(BAND_RATIO) + 1e-9)


def small_set_signatures(shingles: np.ndarray) -> np.ndarray:
    """All pairs of a small set's first few hashes.

    Similar sets have the first two of their common hashes among those few, as
    neither set has more than a fifth of its hashes to itself.
    """
    size = len(shingles)
    least = -(-size * LEAST_SHARED // OF_UNION)
    if not 2 <= least < size + (size * OF_UNION // LEAST_SHARED > size):
        return np.zeros(0, np.uint64)
    low, high = np.triu_indices(min(size, size - least + 2), 1)
    first = np.sort(mixed(shingles))
    return mixed(first[low] + mixed(first[high]))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a set in its size band, and in the next if a similar set can lie there."""
    size = len(shingles)
    bands = {band_of(size), band_of(max(size, size * OF_UNION // LEAST_SHARED))}
    found = [small_set_signatures(shingles)] if size <= SMALL_SET else []
    for band in bands:
        largest = BAND_RATIO ** (band + 1) - 1
        k = 2 * largest * (OF_UNION - LEAST_SHARED) // (OF_UNION + LEAST_SHARED)
        if not k:
            continue  # only equal sets are similar there
        partitions = k // 2 + 1 + int(np.ceil(SPARE * k))
        mixed_up = mixed(shingles + np.uint64(band))
        cell = (mixed_up % np.uint64(3 * partitions)).astype(np.int64)
        part = np.zeros(3 * partitions, np.uint64)
        np.add.at(part, cell, mixed(mixed_up))
        part = part.reshape(-1, 3)[:MOST_PARTITIONS]
        for left_out in range(3):
            a, b = part[:, (left_out + 1) % 3], part[:, (left_out + 2) % 3]
            place = np.arange(len(part), dtype=np.uint64) * np.uint64(3) + np.uint64(left_out)
            named = mixed(a + mixed(b + mixed(place + np.uint64(band << 40))))
            found.append(named[(a != 0) | (b != 0)])
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def _nodes(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, node and sketch of every document; node is null for texts without words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s) if len(s) else None, sketch(s)) for _, s in shingle_sets(batch.column(1))]
            sizes, keys, sketches = zip(*sets) if sets else ((), (), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id bigint, n_shingles bigint, node bigint, sketch binary")


def _signature_rows(documents: DataFrame) -> DataFrame:
    """signature, node: each distinct set of a task once, so exact copies do not pile up."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows, nodes, count = [], [], 0
            for _, shingles in shingle_sets(batch.column(0)):
                key = set_key(shingles) if len(shingles) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                rows.append(signatures(shingles))
                nodes.append(np.full(len(rows[-1]), key))
                count += len(rows[-1])
                if count >= 1 << 18:
                    yield _pair_batch(rows, nodes)
                    rows, nodes, count = [], [], 0
            if rows:
                yield _pair_batch(rows, nodes)

    return documents.select("text").mapInArrow(find, "signature bigint, node bigint")


def _pair_batch(rows: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(x), pa.int64()) for x in (rows, nodes)]
    return pa.RecordBatch.from_arrays(columns, names=["signature", "node"])


def _sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """node, shingles of the documents named in ``wanted`` (doc_id, node)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [pa.array(s.astype(np.int64)) for _, s in shingle_sets(batch.column(1))]
            column = pa.array([s.to_numpy() for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], names=["node", "shingles"])

    texts = documents.select("doc_id", "text").join(sent_if_small(wanted), "doc_id").select("node", "text")
    return texts.mapInArrow(find, "node bigint, shingles array<bigint>").dropDuplicates(["node"])


def first_pairs(shared: DataFrame) -> DataFrame:
    """a, b: all pairs of small groups, and every member of a larger one with its centre."""
    common = shared.groupBy("node").agg(F.count("*").alias("common"))
    by_signature = Window.partitionBy("signature")
    ranked = by_signature.orderBy(F.desc("common"), "node")
    before = {f"before_{k}": F.lag("node", k).over(ranked) for k in range(1, SMALL_GROUP)}
    placed = shared.join(common, "node").withColumns(
        {"members": F.count("*").over(by_signature), "centre": F.first("node").over(ranked), **before}
    )
    near = [F.when(F.col("members") <= SMALL_GROUP, F.col(name)) for name in before]
    partners = placed.select(F.col("node").alias("a"), F.explode(F.array("centre", *near)).alias("b"))
    return partners.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_members(
    roots: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, sides: np.ndarray, most: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of members in different components that may be similar, and whether the first has more such partners.

    A pair has a member on either side; ``sides`` tells for both sides who is there.
    Members of the largest component are only partners, as each pair has a
    member outside it. Each of the others gets its ``most`` nearest.
    """
    _, component, members = np.unique(roots, return_inverse=True, return_counts=True)
    outside = np.flatnonzero(component != members.argmax())
    step = max(1, SKETCH_PAIRS // len(roots))
    for at in range(0, len(outside), step):
        rows = outside[at : at + step]
        apart = np.zeros((len(rows), len(roots)), np.int64)
        for part in sketches.T:
            apart += np.bitwise_count(part[rows, None] ^ part[None, :])
        size, other = sizes[rows, None], sizes[None, :]
        near = (OF_UNION + LEAST_SHARED) * apart <= (OF_UNION - LEAST_SHARED) * (size + other)
        near &= OF_UNION * np.minimum(size, other) >= LEAST_SHARED * np.maximum(size, other)
        near &= component[rows, None] != component[None, :]
        near &= (sides[0, rows, None] & sides[1][None, :]) | (sides[1, rows, None] & sides[0][None, :])
        more = near.sum(axis=1) > most
        if more.any():
            nearest = np.argpartition(np.where(near, apart, 1 << 40), most - 1, axis=1)[:, :most]
            chosen = np.zeros_like(near)
            np.put_along_axis(chosen, nearest, True, axis=1)
            near &= chosen
        row, partner = np.nonzero(near)
        yield rows[row], partner, more[row]


def open_pairs(shared: DataFrame, described: DataFrame, roots: DataFrame, most: int) -> DataFrame:
    """a, b, more: pairs of larger groups that may be similar and lie in different components."""
    members = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    size = F.count("*").alias("members")
    groups = members.groupBy("signature").agg(size, F.min("root").alias("low"), F.max("root").alias("high"))
    unsettled = groups.where((F.col("members") > SMALL_GROUP) & (F.col("low") != F.col("high")))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = members.join(unsettled.select("signature", blocks.alias("blocks")), "signature").join(described, "node")
    # Every block of a group meets every other, and itself, so no task holds more than two.
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    dealt = placed.select("signature", "node", "root", "size", "sketch", block, F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    member = F.struct("node", "root", "size", "sketch", (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right"))
    meeting = dealt.groupBy("signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    gathered = meeting.agg(F.collect_list(member).alias("members")).select("members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                node, root, size, sketches, *sides = (group.values.field(k) for k in range(6))
                bits = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(len(node), -1)
                nodes, sides = node.to_numpy(), np.stack([side.to_numpy(zero_copy_only=False) for side in sides])
                for a, b, more in near_members(root.to_numpy(), size.to_numpy(), bits, sides, most):
                    columns = [pa.array(np.minimum(nodes[a], nodes[b])), pa.array(np.maximum(nodes[a], nodes[b])), pa.array(more)]
                    yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "more"])

    pairs = gathered.mapInArrow(compare, "a bigint, b bigint, more boolean")
    return pairs.groupBy("a", "b").agg(F.max("more").alias("more"))


def similar_pairs(documents: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """a, b: the pairs whose exact Jaccard similarity reaches the bound."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = freeze(nodes.join(named, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    sets = freeze(_sets(documents, wanted))
    left, right = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return both.withColumn("shared", shared).where(OF_UNION * F.col("shared") >= LEAST_SHARED * union).select("a", "b")


def linked_nodes(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, root: the component of every node that is similar to another."""
    described = nodes.groupBy("node").agg(F.min("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    shared = freeze(rows_with_company(_signature_rows(documents), "signature").distinct())
    pairs = first_pairs(shared)
    for k in "ab":
        pairs = pairs.join(described.select(F.col("node").alias(k), F.col("size").alias(f"size_{k}")), k)
    pairs = freeze(pairs.where(OF_UNION * small >= LEAST_SHARED * large).select("a", "b"))
    links = freeze(similar_pairs(documents, nodes, pairs))
    most, more = FIRST_PARTNERS, True
    while more:
        roots = components(links)
        pairs = freeze(open_pairs(shared, described, roots, most))
        more = not pairs.where("more").isEmpty()
        if pairs.isEmpty():
            return roots
        links = freeze(links.unionByName(similar_pairs(documents, nodes, pairs.select("a", "b"))))
        most *= MORE_PARTNERS
    return components(links)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id of every row; component_id is the smallest doc_id reachable by links.

    Shingles are runs of five words, A-Z taken as a-z; a shorter text is one
    shingle. Texts without words are linked with nothing. Rows without a doc_id
    are returned and can link others, but name no component. Repeated rows are
    returned as often as they occur.
    """
    nodes = freeze(_nodes(documents))
    filled = nodes.where(F.col("node").isNotNull())
    roots = linked_nodes(documents, filled)
    first = filled.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    tied = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = tied.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    groups = freeze(tied.join(least, "root").select("node", "component_id"))
    joined = nodes.join(sent_if_small(groups), "node", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
