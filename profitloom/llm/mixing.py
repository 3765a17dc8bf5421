"""Mixing sources to target weights by a splitting tree of block quotas.

A keyed hash puts each source's documents into a random order and cuts it into
blocks.  A source's target fixes how many blocks are drawn from it, some more than once.
The tree splits these quotas among groups of output shards: each node deals its draws to
its two halves by a multivariate hypergeometric draw, so every group gets exact numbers of
blocks whose mix is that of a full shuffle.  Groups then take disjoint runs of each
source's permuted draws.  There are only as many groups as can draw many blocks of each large
source; a larger input has more shards in a group, and a keyed hash deals the group's documents
to them one by one.  So each shard has the mix of its group, and shuffles its documents locally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitloom.llm.storage import staged

# Bound on what the driver plans and broadcasts: blocks of all sources.
MOST_BLOCKS = 1 << 19
BLOCKS_OF_SOURCE = 1024
SHARD_WORDS = 2_000_000
# A group of shards draws about so many blocks, or more, of each source with a hundredth of the mix.
GROUP_DRAWS = 64


def fair_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = total - targets[~open_].sum()
        share = left * weights * open_ / weights[open_].sum()
        full = open_ & (share >= most * sizes)
        if not full.any():
            return np.where(open_, share, targets)
        targets[full] = most * sizes[full]
        open_ &= ~full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Draws of each source for each shard, (shards, sources); columns sum to ``quotas``."""
    rng = np.random.default_rng(seed)
    dealt = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, quotas.astype(np.int64))]
    while nodes:
        low, high, own = nodes.pop()
        if high - low == 1:
            dealt[low] = own
            continue
        middle = (low + high) // 2
        left = rng.multivariate_hypergeometric(own, int(own.sum()) * (middle - low) // (high - low))
        nodes += [(middle, high, own - left), (low, middle, left)]
    return dealt


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with what a mix of its sources takes of it.

    A document's ``size`` is its number of words (runs of anything but ASCII white space; 0 for a null text).
    Sources in code point order, null last, have ``weights`` in turn and share ``total`` times all words; no source's
    ``target`` exceeds ``most`` times its ``source_size``.  ``taken`` is the number of words taken, repeats
    counted: it sums to the rounded target of each source, so at most one document of a source is cut.
    ``shards`` lists the output shard of each copy, a cut copy of less than half the document left out.
    Empty documents follow their block with 0 words; rows that repeat a doc_id are documents of their own.
    The result depends only on the rows, not on their partitions.  Columns added here replace equal names."""
    spark = docs.sparkSession
    made = ["size", "source_size", "target", "taken", "shards"]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    sized = docs.drop(*made).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_place": place,
    })
    small = staged(sized.select("_key", "size", "_place", "doc_id"), "document-sizes")
    sources = small.groupBy("_key").agg(F.sum("size").alias("size")).toPandas()
    if sources.empty:
        return sized.select(*docs.drop(*made).columns, "size", *(
            F.lit(None).cast(t).alias(c) for c, t in zip(made[1:], ("long", "double", "long", "array<int>"))))
    sources = sources.sort_values("_key", key=lambda k: k.map(lambda x: (x == "", x)), ignore_index=True)
    sizes = sources["size"].to_numpy(np.int64)
    turn = np.resize(np.array(weights, float), len(sizes))
    targets = fair_targets(sizes.astype(float), turn, total * float(sizes.sum()), most)
    blocks = int(min(BLOCKS_OF_SOURCE, max(1, MOST_BLOCKS // len(sizes))))
    words = np.minimum(np.rint(targets), np.floor(most * sizes)).astype(np.int64)
    rounds, rest = np.divmod(words, np.maximum(sizes, 1))

    block = F.pmod(F.col("_place"), F.lit(blocks)).cast("int")
    in_order = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    cuts = spark.createDataFrame(pa.table({"_key": sources["_key"].tolist(), "_rest": rest}))
    last = (
        small.groupBy("_key", block.alias("_block")).agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(in_order), F.lit(0)))
        .join(cuts, "_key").where("_before < _rest and _rest <= _before + _words")
        .select("_key", "_block", F.expr("_rest - _before").alias("_left")).toPandas().set_index("_key")
    )
    cut_block = last["_block"].reindex(sources["_key"]).fillna(-1).to_numpy(int)
    draws = rounds * blocks + cut_block + 1
    shards = max(1, -(-int(words.sum()) // SHARD_WORDS))
    large = words >= min(words.sum() / 100, words.max())
    in_group = -(-shards // max(1, int(draws[large].min()) // GROUP_DRAWS))
    groups = -(-shards // in_group)
    dealt = split_quotas(draws, groups, seed)
    rng = np.random.default_rng(seed)
    plan = []
    for k, key in enumerate(sources["_key"]):
        group = np.full(int(rounds[k] + 1) * blocks, -1)
        group[rng.permutation(draws[k])] = np.repeat(np.arange(groups), dealt[:, k])
        left = int(last["_left"].get(key, 0))
        for b, own in enumerate(group.reshape(-1, blocks).T.tolist()):
            plan.append((key, b, int(sizes[k]), float(targets[k]), int(rounds[k]), [g for g in own if g >= 0],
                         left if b == cut_block[k] else None))
    names = ["_key", "_block", "source_size", "target", "_rounds", "_groups", "_left"]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.float64(), pa.int32(), pa.list_(pa.int32()), pa.int64()]
    planned = spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(zip(*plan), kinds)], names))

    joined = sized.withColumn("_block", block).join(F.broadcast(planned), ["_key", "_block"])
    # Only the block in which a source's quota ends is taken in order, up to the word.
    order = Window.partitionBy("_key", "_block").orderBy("_place", "doc_id", "size")
    ended = joined.where("_left is not null").withColumn(
        "_before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    part = F.greatest(F.lit(0), F.least("size", F.col("_left") - F.col("_before")))
    rows = joined.where("_left is null").withColumn("_part", F.col("size") * (F.size("_groups") - F.col("_rounds"))).unionByName(
        ended.withColumn("_part", part).drop("_before"))
    copies = F.when(F.col("_left").isNotNull() & (F.col("_part") * 2 < F.greatest("size", F.lit(1))), F.col("_rounds"))

    def shard(group, copy):
        return (group * in_group + F.pmod(F.xxhash64(F.lit(seed), copy, "doc_id", "size"), F.lit(in_group))).cast("int")

    return rows.select(
        *docs.drop(*made).columns, "size", "source_size", "target",
        (F.col("size") * F.col("_rounds") + F.col("_part")).cast("long").alias("taken"),
        F.transform(F.slice("_groups", F.lit(1), F.coalesce(copies, F.size("_groups"))), shard).alias("shards"),
    )


def shuffled_shards(mixed: DataFrame, seed: int = 1) -> DataFrame:
    """One row per taken copy with its ``shard``, each shard's rows together in a random order."""
    copies = mixed.select("*", F.posexplode("shards").alias("_copy", "shard"))
    return (
        copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "_copy"))
        .drop("_copy", "shards")
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix of all rows of ``documents``: what is taken of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).drop("text", "source")
