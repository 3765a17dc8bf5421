"""Groups of near-equal texts by DartMinHash signatures.

Texts are compared as weighted sets of five-word shingles.  Signatures that agree in a
whole band fall into one bucket.  Within buckets, the share of equal signature
coordinates settles most pairs; pairs too close to the threshold for that are
settled by their shingles, unless other links already connect them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.components import connected_components, spanning_roots
from profitloom.llm.shingles import COORDINATES, band_keys, dart_signatures, mix, shingle_cells, sketch_bytes
from profitloom.llm.storage import slices, staged, tidy

TILE_ROWS = 1024
# Three standard deviations of the estimate at the threshold.
MARGIN = 0.055
FILTER_BITS = 1 << 24


def row_key() -> Column:
    """A hash of doc_id and text: rows that share a doc_id but not a text stay apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def signatures(docs: DataFrame) -> DataFrame:
    """``node`` (the row's key), ``doc``, ``bands``, ``sketch`` and two hashes ``a`` and ``b`` of the whole
    shingle set of each row; the hashes are null for a text without a word."""

    def sign(batches):
        import pyarrow as pa

        for batch in batches:
            for some in slices(batch):
                cells, counts = shingle_cells(some.column(2).to_pylist())
                made, ends = dart_signatures(cells, counts), np.cumsum(counts)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(cells + np.uint64(k)))])[ends] for k in (1, 2)]
                seals = [np.diff(x, prepend=np.uint64(0)).view(np.int64) for x in sums]
                bands = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(made).ravel()), 26).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), *[pa.array(x, mask=counts == 0) for x in seals], bands,
                     pa.array([x.tobytes() for x in sketch_bytes(made)], pa.binary())],
                    ["node", "doc", "a", "b", "bands", "sketch"],
                )

    return docs.select(
        row_key().alias("node"), F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text")
    ).mapInArrow(tidy(sign), "node long, doc long, a long, b long, bands array<long>, sketch binary")


def among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows whose ``node`` is one of ``nodes``, and a few others whose hash equals one of theirs.

    A bitmap of hashed nodes, ``FILTER_BITS`` bits however many there are, is broadcast, so that later
    joins shuffle little else."""
    slot = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    marks = nodes.groupBy(F.bitmap_bucket_number(slot).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    return (
        rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("_part")).where(marked)
        .drop("_part", "_bits")
    )


def tiles(members: DataFrame, payload: DataFrame) -> DataFrame:
    """Rows of ``members`` (``key``, ``p``, ``q``, ``part``, ``node``) with the node's payload, each tile's rows together."""
    many = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile = ["key", "p", "q"]
    return members.join(payload, "node").repartition(many, *tile).sortWithinPartitions(*tile)


def runs(batches, most_columns: int):
    """Consecutive rows with equal first three columns, as (key, lists of the other columns)."""
    held, key = [[] for _ in range(most_columns)], None
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for row in zip(*columns):
            if row[:3] != key:
                if key is not None:
                    yield key, held
                key, held = row[:3], [[] for _ in range(most_columns)]
            for own, value in zip(held, row[3:]):
                own.append(value)
    if key is not None:
        yield key, held


def near_estimates(sketches: np.ndarray, parts: np.ndarray, two_parts: bool, least: float):
    """Pairs (i < j) of a tile whose sketches agree in a share of ``least`` or more, and that share.

    In a tile of two parts only pairs across them count: the others meet elsewhere."""
    found = []
    for i in range(len(sketches) - 1):
        share = (sketches[i + 1 :] == sketches[i]).sum(axis=1) / COORDINATES
        near = share >= least
        if two_parts:
            near &= parts[i + 1 :] != parts[i]
        if near.any():
            j = np.flatnonzero(near)
            found.append((np.full(len(j), i), j + i + 1, share[j]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]


def near_text_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``group_id``, ``kept`` and ``row_key`` for every row of ``docs``: texts that are linked, directly
    or through others, by a similarity of ``least`` or more share the smallest doc_id among them, whose row is kept.

    Similarity is the weighted Jaccard index of the texts' shingles.  Null texts and texts without a word
    are groups of their own.  Rows are told apart by ``row_key``, a hash of doc_id and text, so different texts
    under one doc_id are grouped each by its own likeness; rows alike in both have equal results.  Rows without a
    doc_id take part, and are kept only in groups without any doc_id.  Equal texts are compared once.  A bucket of more than ``TILE_ROWS`` texts is
    compared in tiles by several tasks, and tasks return at most one link per text and tile, never all pairs."""
    signed = staged(signatures(docs), "signatures")
    classes = signed.where("a is not null").groupBy("a", "b").agg(
        F.min(F.struct(F.col("doc").isNull().alias("none"), "doc", "node")).alias("first"))
    sketches = signed.select("node", "sketch").dropDuplicates(["node"])
    spread = signed.select("node", "bands").join(classes.select("first.node"), "node", "left_semi").dropDuplicates(
        ["node"]).select("node", F.explode("bands").alias("key"))
    shared = spread.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    part = F.pmod(F.xxhash64("node", "key"), F.col("_parts")).cast("int")
    members = (
        spread.join(shared, "key").withColumn("_parts", parts).withColumn("part", part)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select("key", F.least("part", "_other").alias("p"), F.greatest("part", "_other").alias("q"), "part", "node")
    )

    def estimate(batches):
        """Certain links as (node, other); nodes of uncertain pairs with their tile."""
        import pyarrow as pa

        for (key, p, q), (part, nodes, sketch) in runs(batches, 3):
            nodes, part = np.array(nodes), np.array(part)
            i, j, share = near_estimates(
                np.frombuffer(b"".join(sketch), np.uint8).reshape(len(nodes), -1), part, p != q, least - MARGIN)
            sure = share >= least + MARGIN
            roots = spanning_roots(i[sure], j[sure], len(nodes))
            linked = np.flatnonzero(roots != np.arange(len(nodes)))
            open_ = roots[i] != roots[j]
            unsure = np.unique(np.concatenate([i[open_], j[open_]]))
            n, m = len(linked), len(unsure)
            if n + m:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([nodes[linked], nodes[unsure]])),
                     pa.array([*nodes[roots[linked]].tolist(), *[None] * m], pa.int64()),
                     pa.array([*[None] * n, *[key] * m], pa.int64()), pa.array([p] * (n + m), pa.int32()),
                     pa.array([q] * (n + m), pa.int32()), pa.array(np.concatenate([part[linked], part[unsure]]), pa.int32())],
                    ["node", "other", "key", "p", "q", "part"],
                )

    found = staged(
        tiles(members, sketches).select("key", "p", "q", "part", "node", "sketch").mapInArrow(
            tidy(estimate), "node long, other long, key long, p int, q int, part int"), "estimated-links")
    sure = staged(connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))),
                  "certain-groups")
    unsure = found.where("other is null").select("key", "p", "q", "part", "node").join(sure, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    divided = unsure.groupBy("key", "p", "q").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b")
    unsure = staged(unsure.join(divided.drop("_a", "_b"), ["key", "p", "q"]), "uncertain-members")

    def weigh(batches):
        import pyarrow as pa

        for batch in batches:
            for some in slices(batch):
                cells, counts = shingle_cells(some.column(1).to_pylist())
                sets = np.split(cells, np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([np.unique(x.astype("<u4")).tobytes() for x in sets], pa.binary())], ["node", "cells"])

    texts = among(
        docs.select(row_key().alias("node"), F.col("text").cast("string").alias("text")),
        unsure.select("node").distinct()).mapInArrow(tidy(weigh), "node long, cells binary").dropDuplicates(["node"])

    def settle(batches):
        """Links between groups that the shingles themselves confirm, most likely pairs first."""
        import pyarrow as pa

        for (_, p, q), (part, nodes, groups, sketch, cells) in runs(batches, 5):
            i, j, share = near_estimates(
                np.frombuffer(b"".join(sketch), np.uint8).reshape(len(nodes), -1), np.array(part), p != q, least - MARGIN)
            sets, group, links = [np.frombuffer(x, "<u4") for x in cells], np.array(groups), []
            for k in np.argsort(-share, kind="stable"):
                a, b = i[k], j[k]
                if group[a] == group[b]:
                    continue
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if both >= least * (len(sets[a]) + len(sets[b]) - both):
                    links.append((nodes[a], nodes[b]))
                    group[group == group[b]] = group[a]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    settled = staged(
        tiles(unsure, sketches.join(texts, "node")).select("key", "p", "q", "part", "node", "component", "sketch", "cells")
        .mapInArrow(tidy(settle), "a long, b long"), "settled-links")
    groups = connected_components(sure.select(F.col("node").alias("a"), F.col("component").alias("b")).union(settled))
    linked = classes.join(groups, F.col("first.node") == F.col("node"), "left").select(
        "a", "b", "first", F.coalesce("component", "first.node").alias("component"))
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    named = linked.join(heads, "component").select("a", "b", "head")
    wordless = F.col("a").isNull()
    return signed.select("node", "doc", "a", "b").join(named, ["a", "b"], "left").select(
        F.col("doc").alias("doc_id"), F.when(wordless, F.col("doc")).otherwise(F.col("head.doc")).alias("group_id"),
        (wordless | (F.col("node") == F.col("head.node"))).alias("kept"), F.col("node").alias("row_key"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-equal texts of the ``documents`` table."""
    return near_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
