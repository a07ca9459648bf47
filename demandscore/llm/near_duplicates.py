"""Groups of near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct runs of words. Equal sets are one member
from the start. Every other pair is found by trees: at each node a document
picks some of its minwise tokens and moves to the child named by each, so two
documents stay together with at least their similarity. A node that has become
small is compared exhaustively; a node of one document ends. Independent trees
are repeated until a pair at the threshold is missed by all of them with a
chance under one in ten thousand (see TREES). Links found by token agreement
are then confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscore.llm.components import components
from demandscore.llm.scratch import Scratch, read_table
from demandscore.llm.words import SPACES, byte_values, mix, shingle_sets, whole_groups

# Two documents of similarity s share a first-level node with chance s, and one
# child of each large node on average: over 0.5 for a tree in practice, so 14
# trees miss under 1 pair in 10,000.
TREES = 14
TOKENS = 64
TOKENS_SCHEMA = "doc_id long, n_shingles long, digest_a long, digest_b long, tokens array<int>"
# Tokens after those of the trees that tell how alike the documents of a node are.
PROBES = 16
# Of the other tokens' last bits, how many may differ from those of most documents of
# a large node before a document is parted from them: documents that are 66 % like them
# differ in 8 of 50 on average.
STRAY_BITS = 3
# Levels below the first; nodes still large then are taken for near copies of one text.
LEVELS = 2
NODE_LIMIT = 1000
# Token agreement of a pair at threshold t falls below t - 0.17 with a chance
# under 1 in 1,000 (64 tokens); such a pair can still be linked through others.
SLACK = 0.17


def tokens_of(size: int):
    """Size, digest and minwise tokens of each document's set of shingles."""
    seeds = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(SPACES, lower=True)
        for batch in batches:
            n = batch.num_rows
            counts = np.zeros(n, np.int64)
            digests = np.zeros((2, n), np.uint64)
            tokens = np.zeros((n, TOKENS), np.uint32)
            for i, shingles in enumerate(shingle_sets(batch.column(1), size, values)):
                counts[i] = len(shingles)
                if len(shingles):
                    digests[:, i] = shingles.sum(), mix(shingles ^ seeds[0]).sum()
                    least = [(part[:, None] * seeds).min(axis=0) for part in np.split(shingles, range(2048, len(shingles), 2048))]
                    tokens[i] = np.min(least, axis=0) >> np.uint64(32)
            lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * TOKENS, tokens.view(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), *map(pa.array, digests.view(np.int64)), lists],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "tokens"],
            )

    return run


def _groups(n: int, neighbours) -> np.ndarray:
    """Label 0..n-1 by component, asking for the neighbours of each item once.

    neighbours(i, rest) tells which of rest are linked with i. Items found are
    not compared with each other again, so n near copies take about n steps.
    """
    label, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        found = [first]
        while found and len(rest):
            near = neighbours(found.pop(), rest)
            label[rest[near]] = first
            found += rest[near].tolist()
            rest = rest[~near]
    return label


def _stars(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    other = label != np.arange(len(label))
    return ids[other], ids[label[other]]


def _edge_batches(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x).astype(np.int64) for x in zip(*pairs))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _by_node(table: pa.Table, key: str) -> Iterator[pa.Table]:
    keys = table.column(key).to_numpy()
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    for low, high in zip(edges[:-1], edges[1:]):
        if high - low > 1:
            yield table.slice(low, high - low)


def compare_tokens(least: float):
    """Link documents of a node that agree in a share `least` of their tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            pairs = []
            for node in _by_node(table, "node"):
                ids = node.column("id").to_numpy()
                tokens = node.column("tokens").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                pairs.append(_stars(ids, _groups(len(ids), lambda i, rest: (tokens[rest] == tokens[i]).mean(axis=1) >= least)))
            if pairs:
                yield _edge_batches(pairs)

    return run


def compare_sets(size: int, percent: int):
    """Link documents of a node whose sets share `percent` % of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(SPACES, lower=True)
        for table in whole_groups(batches, "node"):
            pairs = []
            for node in _by_node(table, "node"):
                ids = node.column("id").to_numpy()
                sets = list(shingle_sets(node.column("text").combine_chunks(), size, values))
                counts = np.array([len(s) for s in sets])
                distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
                starts = np.cumsum(counts) - counts
                inside = np.zeros(len(distinct), bool)

                def linked(i, rest):
                    own = codes[starts[i] : starts[i] + counts[i]]
                    inside[own] = True
                    shared = np.add.reduceat(inside[codes], starts, dtype=np.int64)[rest]
                    inside[own] = False
                    return 100 * shared >= percent * (counts[i] + counts[rest] - shared)

                pairs.append(_stars(ids, _groups(len(ids), linked)))
            if pairs:
                yield _edge_batches(pairs)

    return run


def _compare(rows: DataFrame, run) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node", "id").mapInArrow(run, "a long, b long")


def _blocks(rows: DataFrame, pivot: str) -> DataFrame:
    """Deal each node's rows into blocks of NODE_LIMIT; the pivot joins every block."""
    blocks = F.ceil(F.col("size") / NODE_LIMIT).cast("int")
    own = F.pmod(F.xxhash64("id", "node"), blocks).cast("int")
    block = F.explode(F.when(F.col("id") == F.col(pivot), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own)))
    return rows.withColumn("block", block).withColumn("node", F.xxhash64("node", "block")).drop("block")


def _paths(threshold: float) -> list[Column]:
    """Two places in the tokens for each child of a node, null for children it lacks.

    Documents at the threshold agree in both with chance threshold ** 2, so a
    node has 1 / threshold ** 2 children on average and such a pair shares one.
    """
    children = threshold**-2

    def draw(*seed: int, below: int) -> Column:
        return F.pmod(F.xxhash64("node", *map(F.lit, seed)), F.lit(below)).cast("int")

    places = [F.struct(*[(draw(i, k, below=TOKENS - TREES) + TREES).alias("pq"[k]) for k in (0, 1)]) for i in range(math.ceil(children))]
    return [F.when(draw(i, below=1000) < 1000 * (children - i), place) for i, place in enumerate(places)]


def _signs() -> Column:
    """One bit from each probed token, packed into a number."""
    bits = [F.shiftleft(F.element_at("tokens", TREES + i + 1).bitwiseAND(1), i) for i in range(PROBES)]
    return sum(bits[1:], bits[0]).alias("signs")


def _likeness() -> Column:
    """The mean token agreement of all pairs of documents in a group, from their signs.

    Bits of equal tokens are equal and those of others are equal half the time,
    so a mean of +1 and -1 over the group, squared, is the share of equal pairs.
    """
    means = [F.avg(F.shiftright("signs", i).bitwiseAND(1) * 2 - 1) for i in range(PROBES)]
    return sum((m * m for m in means[1:]), means[0] * means[0]) / PROBES


def _strays(dealt: DataFrame, members: DataFrame, scratch: Scratch) -> DataFrame:
    """Documents of large nodes of near copies that are less like the others there, as (id, node)."""
    places = range(TOKENS - TREES)
    bits = [F.shiftleft(F.element_at("tokens", TREES + i + 1).bitwiseAND(1).cast("long"), i) for i in places]
    signed = members.select("id", sum(bits[1:], bits[0]).alias("bits"))
    signed = scratch.keep(dealt.select("id", "node").join(signed, "id"))
    common = [F.when(F.avg(F.shiftright("bits", i).bitwiseAND(1)) >= 0.5, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i in places]
    centres = signed.groupBy("node").agg(sum(common[1:], common[0]).alias("centre"))
    return signed.join(centres, "node").where(F.bit_count(F.col("bits").bitwiseXOR(F.col("centre"))) > STRAY_BITS).select("id", "node")


def tree_nodes(members: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """(node, id) for every node small enough to compare, of all trees.

    members holds (id, tokens). A large node whose documents agree on average as
    much as linked ones do holds near copies, which no path would part. It is
    dealt into blocks that share one document, and dealt anew in every tree; so
    is a node that stays large through all levels. Documents that are only partly
    like the others there also go on to children, where they meet their own copies.
    """
    first = F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")
    level = members.select("id", _signs(), first).select("id", "signs", F.xxhash64("tree", "token").alias("node"))
    leaves = []
    for depth in range(LEVELS + 1):
        sizes = level.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("least"), _likeness().alias("likeness"))
        sized = scratch.keep(level.drop("signs").join(sizes.where("size > 1"), "node"))
        leaves.append(sized.where(F.col("size") <= NODE_LIMIT).select("node", "id"))
        large = sized.where(F.col("size") > NODE_LIMIT)
        settled = (F.col("likeness") >= threshold - SLACK) | F.lit(depth == LEVELS)
        dealt = large.where(settled)
        leaves.append(_blocks(dealt, "least").select("node", "id"))
        if depth == LEVELS or large.isEmpty():
            break
        large = large.where(~settled).select("id", "node").union(_strays(dealt, members, scratch))
        paths = F.explode(F.array_compact(F.array(*_paths(threshold)))).alias("path")
        children = large.select("id", "node", paths).join(members, "id")
        child = F.xxhash64("node", "path", F.expr("tokens[path.p]"), F.expr("tokens[path.q]")).alias("node")
        level = children.select("id", _signs(), child)
    nodes = leaves[0]
    for more in leaves[1:]:
        nodes = nodes.union(more)
    return nodes


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of `words`-word runs are `percent` % alike or more.

    Returns doc_id, n_shingles, component_id (smallest id reachable over links,
    itself included) and kept (whether it is that id), a row for each input
    row. A-Z compare as a-z, words end at ASCII white space. Texts that are
    null, empty or without words have no shingles and link with nothing; texts
    shorter than a run are one shingle. Rows that repeat an id are one document
    with several texts. Rows without an id stay alone: component_id is null and
    kept is true. Other columns of docs are not read.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = scratch.keep(texts.mapInArrow(tokens_of(words), TOKENS_SCHEMA))
    digest = ["n_shingles", "digest_a", "digest_b"]
    some = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = scratch.keep(some.groupBy(*digest).agg(F.min("doc_id").alias("id")))
    members = classes.select("id", *digest).join(some.withColumnRenamed("doc_id", "id"), ["id", *digest])
    members = scratch.keep(members.select("id", "tokens").dropDuplicates(["id"]))

    nodes = tree_nodes(members, percent / 100, scratch)
    loose = _compare(nodes.join(members, "id").select("node", "id", "tokens"), compare_tokens(percent / 100 - SLACK))
    loose = scratch.keep(components(scratch.keep(loose), scratch))

    sizes = loose.groupBy("component").agg(F.count("*").alias("size"))
    chosen = loose.join(sizes, "component").withColumnRenamed("component", "node")
    # The ids are few next to the texts: hashing them spares a sort of the texts.
    near = scratch.keep(texts.join(chosen.hint("shuffle_hash"), "id"))
    exact = compare_sets(words, percent)
    edges = scratch.keep(_compare(_blocks(near.withColumn("pivot", F.col("node")), "pivot").select("node", "id", "text"), exact))
    edges = edges.union(_equal_ids(some, classes, digest))
    linked = scratch.keep(components(edges, scratch))
    edges = edges.union(_stragglers(near, linked, exact, scratch))
    linked = components(edges, scratch)

    own = prints.select("doc_id", *digest).join(classes.withColumnRenamed("id", "same"), digest, "left")
    found = own.join(linked.withColumnRenamed("id", "same"), "same", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "same", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _equal_ids(some: DataFrame, classes: DataFrame, digest: list[str]) -> DataFrame:
    """Links between the texts of an id that has several."""
    several = some.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    return some.join(several, "doc_id").join(classes, digest).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))


def _stragglers(near: DataFrame, linked: DataFrame, exact, scratch: Scratch) -> DataFrame:
    """Links between blocks that the shared document of the blocks has not made.

    Documents of a component dealt into several blocks that are not yet linked
    with its smallest id are compared with every block of it, in groups of at
    most NODE_LIMIT; among near copies of one text they are few.
    """
    parted = near.where(F.col("size") > NODE_LIMIT).join(linked, "id", "left")
    parted = parted.withColumn("blocks", F.ceil(F.col("size") / NODE_LIMIT).cast("int"))
    apart = scratch.keep(parted.where("component IS NULL OR component <> node"))
    if apart.isEmpty():
        return scratch.keep(apart.select(F.col("id").alias("a"), F.col("id").alias("b")))
    groups = apart.groupBy("node").agg(F.ceil(F.count("*") / NODE_LIMIT).cast("int").alias("groups"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.col("groups"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = parted.join(groups, "node").select("node", "id", "text", own.alias("block"), every("groups").alias("group"))
    visits = apart.join(groups, "node").select("node", "id", "text", every("blocks").alias("block"), group.alias("group"))
    both = rows.union(visits).select(F.xxhash64("node", "block", "group").alias("node"), "id", "text")
    return scratch.keep(_compare(both, exact))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents at 85 % shared runs of three words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that nearly repeat one of smaller id."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
