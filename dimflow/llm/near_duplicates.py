"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its 5-word shingles, and two documents are linked
when their sets have a Jaccard similarity of at least 0.75.

1. Documents with equal sets are one representative from here on, so a group
   of exact copies costs one row however large it is.
2. Every representative walks several independent trees. At each node it
   branches on chosen minwise tokens: documents that agree on one go on
   together. Nodes with few members are compared exhaustively on their
   signatures. In a larger node all members are first compared with one of
   them. Those very close to it are settled: Jaccard distance is a metric, so
   whatever is linked with them is near that member too and joined to it. The
   others branch again.
3. The clusters found so are only candidates. Links are confirmed on full
   shingle sets inside each cluster, which also finds links that the trees
   missed there. A large cluster is compared in blocks: first blocks that
   share pivot documents, then every document outside the cluster's largest
   component against all blocks.

Two sets with similarity 0.75 part at the root of a tree with probability
0.25, so with 16 trees the chance to miss such a pair is about 1 in 10**8 when
their nodes are small and stays below 1 in 10**4 after two more branchings.

Texts without words have an empty set and are linked with nothing. Rows with
the same id are judged by their own texts. Null ids are never linked to other
ids. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm.components import connected_components
from dimflow.llm.words import chunked, distinct, inside_one_text, mixed, ranges, split_words, window_hashes, word_hashes
from dimflow.operators.joins import split_join
from dimflow.session import ensure_checkpoint_dir, new_run_dir
from dimflow.sources.tables import read_table

SHINGLE_WORDS = 5
TREES = 16
SIGNATURE = 48
BRANCHES = 2
DEPTH = 3
SMALL_NODE = 64
BLOCK = 1000
PIVOTS = 16
CANDIDATE_SIMILARITY = 0.5
JOINED_SIMILARITY = 0.4
SETTLED_SIMILARITY = 0.7
HASH_BITS = np.uint64(46)
_MIXERS = [
    (mixed(np.uint64([2 * k + 1]))[0], mixed(np.uint64([2 * k + 2]))[0] | np.uint64(1)) for k in range(SIGNATURE)
]


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts end to end, each text's in order, and their offsets.

    A text of fewer words than ``size`` has one shingle, the whole of it.
    """
    words = split_words(texts, lower=True)
    hashes = word_hashes(words.vocabulary)[words.codes]
    at = inside_one_text(words.offsets, size)
    owners, found = words.owners[at], window_hashes(hashes, size)[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = [int(window_hashes(hashes[words.offsets[i] : words.offsets[i + 1]], int(words.counts[i]))[0]) for i in short]
    owners = np.concatenate([owners, short])
    found = np.concatenate([found, np.array(whole, np.uint64)])
    # The text's number in the upper bits sorts all sets in one pass.
    keys = distinct((owners.astype(np.uint64) << HASH_BITS) | (found >> (np.uint64(64) - HASH_BITS)))
    sizes = np.bincount((keys >> HASH_BITS).astype(np.int64), minlength=len(texts))
    return keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1)), np.concatenate([[0], np.cumsum(sizes)])


def _folded(fold: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: int) -> np.ndarray:
    """``fold`` over each text's values."""
    filled = np.diff(offsets) > 0
    out = np.full(len(offsets) - 1, empty, np.uint64)
    if len(values):
        out[filled] = fold.reduceat(values, offsets[:-1][filled])
    return out


def sketches(texts: pa.Array) -> dict[str, np.ndarray]:
    """Set size, two checksums that identify the set, and its minwise signature."""
    hashes, offsets = shingle_sets(texts)
    signature = np.empty((len(texts), SIGNATURE), np.uint32)
    for place, (shift, factor) in enumerate(_MIXERS):
        signature[:, place] = _folded(np.minimum, (hashes ^ shift) * factor, offsets, 0) >> np.uint64(32)
    return {
        "n_shingles": np.diff(offsets),
        "set_a": _folded(np.add, mixed(hashes), offsets, 0).view(np.int64),
        "set_b": _folded(np.add, mixed(~hashes), offsets, 0).view(np.int64),
        "signature": signature.view(np.int32),
    }


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        found = sketches(batch.column("text"))
        signature = pa.FixedSizeListArray.from_arrays(pa.array(found["signature"].reshape(-1)), SIGNATURE)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(found["n_shingles"], pa.int64()),
                pa.array(found["set_a"]),
                pa.array(found["set_b"]),
                signature.cast(pa.list_(pa.int32())),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
        )


def _node_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each small node with each other; link each group to its first member."""
    for batch in batches:
        left, right = [], []
        members = batch.column("members")
        sizes = np.diff(members.offsets.to_numpy())
        flat = members.flatten()
        docs = flat.field("doc").to_numpy(zero_copy_only=False)
        signatures = flat.field("signature").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIGNATURE)
        end = 0
        for size in sizes:
            begin, end = end, end + int(size)
            own = signatures[begin:end]
            alike = (own[:, None] == own[None]).mean(axis=2) >= CANDIDATE_SIMILARITY
            group = np.arange(size)
            while True:
                joined = np.where(alike, group[None], size).min(axis=1)
                if np.array_equal(joined, group):
                    break
                group = joined
            linked = np.flatnonzero(group != np.arange(size))
            left.append(docs[begin + linked])
            right.append(docs[begin + group[linked]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (left, right)], names=["a", "b"]
        )


def _shared_nodes(nodes: DataFrame, representatives: DataFrame, depth: int) -> DataFrame:
    """Members of all nodes with more than one: the node's ``size`` and ``first`` member and, in a large node,
    the number of places ``alike`` with that member and the ``next`` paths.

    The rows hold no signatures: every later step reads them, and a document stands in many nodes.
    """
    heads = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("doc").alias("first")).where("size > 1")
    is_large = F.col("size") > SMALL_NODE
    opening = representatives.select(F.col("doc").alias("first"), F.col("signature").alias("opening"))
    heads = heads.join(opening, "first").withColumn("opening", F.when(is_large, F.col("opening")))
    alike = F.aggregate(
        F.zip_with("signature", "opening", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x
    )
    turns = range(1, BRANCHES + 1) if depth < DEPTH - 1 else ()
    places = [F.pmod(F.xxhash64("path", F.lit(turn)), F.lit(SIGNATURE)).cast("int") for turn in turns]
    paths = F.array(*[_token(F.col("path"), place) for place in places]).cast("array<long>")
    members = nodes.join(heads, "path").join(representatives, "doc")
    return members.select(
        "path", "doc", "size", "first", alike.alias("alike"), F.when(is_large, paths).alias("next")
    ).checkpoint()


def _token(path: Column, place: Column) -> Column:
    """The path that goes on from ``path`` with the minwise token at ``place``."""
    return F.xxhash64(path, place, F.get("signature", place))


def candidate_edges(representatives: DataFrame) -> DataFrame:
    """Edges between ``doc`` values whose signatures are alike, found by branching on minwise tokens.

    Trees find many edges several times; repeats are left in.
    """
    representatives = representatives.select("doc", "signature")
    trees = representatives.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "*")
    nodes = trees.select(_token(F.col("tree"), F.col("tree")).alias("path"), "doc")
    member = F.collect_list(F.struct("doc", "signature")).alias("members")
    found = []
    for depth in range(DEPTH):
        shared = _shared_nodes(nodes, representatives, depth)
        small = shared.where(F.col("size") <= SMALL_NODE).select("path", "doc").join(representatives, "doc")
        found.append(small.groupBy("path").agg(member).select("members").mapInArrow(_node_edges, "a long, b long"))
        joined = shared.where((F.col("alike") >= JOINED_SIMILARITY * SIGNATURE) & (F.col("doc") != F.col("first")))
        found.append(joined.select(F.col("doc").alias("a"), F.col("first").alias("b")))
        large = shared.where(F.col("alike") < SETTLED_SIMILARITY * SIGNATURE)
        nodes = large.select(F.explode("next").alias("path"), "doc")
    # Agreeing on so many minwise tokens, the rest is compared in blocks.
    block = F.pmod(F.xxhash64("doc"), F.ceil(F.col("size") / SMALL_NODE)).alias("block")
    rest = large.select("path", block, "doc").join(representatives, "doc").groupBy("path", "block").agg(member)
    found.append(rest.select("members").mapInArrow(_node_edges, "a long, b long"))
    edges = found[0]
    for more in found[1:]:
        edges = edges.unionByName(more)
    return edges


def linked_groups(sets: list[np.ndarray], fixed: int = 0) -> np.ndarray:
    """The group of every set under the links of similarity 0.75, as the place of one member.

    A document's links are all found at once by counting, over its shingles,
    the documents that hold them. Documents of the largest group need no
    count of their own once all others have had theirs. With ``fixed``, the
    first ``fixed`` sets are known to be one group.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    group[:fixed] = 0
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    ordered = flat[order]
    pending = np.ones(len(sets), bool)
    while True:
        largest = np.bincount(group).argmax()
        open_ = np.flatnonzero(pending & (group != largest))
        if not len(open_):
            return group
        at = open_[0]
        begin, end = np.searchsorted(ordered, sets[at]), np.searchsorted(ordered, sets[at], side="right")
        shared = np.bincount(holders[ranges(begin, end)], minlength=len(sets))
        linked = 100 * shared >= 75 * (sizes + sizes[at] - shared)
        joined = np.unique(group[linked])
        group[np.isin(group, joined)] = joined[0] if largest not in joined else largest
        pending[at] = False


def _confirm(table: pa.Table) -> pa.Table:
    """Links of one block on full sets: every document with one member of its group."""
    docs = table.column("doc").to_numpy()
    # One row per document and set: repeated rows of the input meet here again.
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
    group = linked_groups(sets)
    return pa.table({"a": pa.array(docs, pa.int64()), "b": pa.array(docs[group], pa.int64())})


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        hashes, offsets = shingle_sets(batch.column("text"))
        blobs = [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("cluster"), batch.column("size"), pa.array(blobs, pa.binary())],
            names=["doc", "cluster", "size", "shingles"],
        )


def confirmed_links(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Edges that hold on full shingle sets, enough to connect all that belongs together.

    ``clusters`` has ``node`` and ``component``; only documents in it are read.
    """
    spark = documents.sparkSession
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = clusters.join(sizes, "component").select(
        F.col("node").alias("doc"), F.col("component").alias("cluster"), "size"
    )
    texts = documents.select(F.col("doc_id").alias("doc"), "text").join(members, "doc")
    folder = f"{new_run_dir(spark, 'near-duplicates')}/sets"
    texts.mapInArrow(_full_sets, "doc long, cluster long, size long, shingles binary").write.parquet(folder)
    sets = spark.read.parquet(folder)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    single = sets.where(F.col("size") <= BLOCK).select("cluster", F.lit(0).alias("block"), "doc", "shingles")
    large = sets.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return single.groupBy("cluster", "block").applyInArrow(_confirm, "a long, b long").where("a != b")
    # The documents with the smallest hashes stand in every block of their cluster.
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.xxhash64("doc"), "doc"))
    pivots = large.select("cluster", "doc").withColumn("rank", rank).where(F.col("rank") <= PIVOTS).drop("rank")
    everywhere = F.explode(F.sequence(F.lit(0), blocks - 1))
    shared = large.join(pivots, ["cluster", "doc"]).select("cluster", everywhere.alias("block"), "doc", "shingles")
    spread = large.select("cluster", own.alias("block"), "doc", "shingles")
    first = single.unionByName(spread).unionByName(shared).dropDuplicates(["cluster", "block", "doc"])
    links = first.groupBy("cluster", "block").applyInArrow(_confirm, "a long, b long").where("a != b").checkpoint()

    # Whatever is outside the largest component of its cluster meets every block.
    found = connected_components(links, "a", "b")
    placed = large.join(found.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc")
    )
    tally = placed.groupBy("cluster", "component").count()
    main = tally.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    apart = placed.join(main, "cluster").where("component != main")
    part = F.pmod(F.xxhash64("doc", F.lit(1)), F.ceil(F.col("size") / BLOCK)).cast("int")
    asking = apart.select("cluster", everywhere.alias("block"), part.alias("part"), "doc", "shingles")
    parts = asking.select("cluster", "part").distinct()
    asked = spread.join(parts, "cluster").select("cluster", "block", "part", "doc", "shingles")
    second = asking.unionByName(asked).dropDuplicates(["cluster", "block", "part", "doc"])
    more = second.groupBy("cluster", "block", "part").applyInArrow(_confirm, "a long, b long").where("a != b")
    return links.unionByName(more)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``."""
    ensure_checkpoint_dir(documents.sparkSession)
    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    sketched = documents.select("doc_id", "text").mapInArrow(_sketched, schema).checkpoint()
    same = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
    alike = same.agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(
        "set_a", "set_b", F.col("first.doc_id").alias("doc"), F.col("first.signature").alias("signature")
    )
    clusters = connected_components(candidate_edges(alike), "a", "b")
    groups = connected_components(confirmed_links(documents, clusters), "a", "b")
    named = alike.select("set_a", "set_b", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "doc").alias("component_id"))
    # All copies of one text, and all empty texts, have one key here.
    judged = split_join(sketched.select("doc_id", "n_shingles", "set_a", "set_b"), named, ["set_a", "set_b"], how="left")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.col("component_id")).otherwise(F.col("doc_id"))
    return judged.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of every near-duplicate group, the one with the smallest id."""
    kept = near_duplicate_groups(documents).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
