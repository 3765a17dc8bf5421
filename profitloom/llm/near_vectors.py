"""Groups of near-equal embeddings by a tiled comparison in PCA order.

Unit vectors are turned so that their leading coordinates carry most of the variance,
sorted by the first one and cut into tiles.  Two tiles are compared only if that
coordinate lets any of their rows be near enough.  Products are summed over leading
coordinates first; what the rest can still add is at most the product of the two
remaining norms, and pairs that cannot reach the threshold any more are given up.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm.components import connected_components, spanning_roots
from profitloom.llm.storage import staged
from profitloom.llm.vectors import as_doubles, matrix, usable

TILE_ROWS = 2048
STEPS = (16, 32)


def principal_axes(vectors: DataFrame, sample_rows: int = 5000) -> dict[int, np.ndarray]:
    """Rotation for each vector length seen in a sample of at most ``sample_rows`` vectors.

    Any rotation keeps all products, so the sample only decides how soon pairs are given up."""
    rows = vectors.select("v").orderBy(F.xxhash64("v")).limit(sample_rows).toPandas()["v"]
    axes = {}
    for size in {len(x) for x in rows}:
        x = np.array([r for r in rows if len(r) == size])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of two blocks of turned unit vectors with a product of ``least`` or more."""
    width = a.shape[1]
    edges = [0, *(s for s in STEPS if s < width), width]
    rest = [[np.sqrt(np.maximum(0, (x[:, e:] ** 2).sum(axis=1))) for e in edges] for x in (a, b)]
    slack = 1e-9
    near = a[:, : edges[1]] @ b[:, : edges[1]].T
    i, j = np.nonzero(near + np.outer(rest[0][1], rest[1][1]) >= least - slack)
    total = near[i, j]
    for k in range(1, len(edges) - 1):
        part = slice(edges[k], edges[k + 1])
        for at in range(0, len(i), 1 << 16):
            some = slice(at, at + (1 << 16))
            total[some] += np.einsum("ij,ij->i", a[i[some], part], b[j[some], part])
        keep = total + rest[0][k + 1][i] * rest[1][k + 1][j] >= least - slack
        i, j, total = i[keep], j[keep], total[keep]
    keep = total >= least
    return i[keep], j[keep]


def near_vector_groups(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Rows link when their non-null labels are equal and the cosine of their vectors is ``least`` or
    more; vectors of different lengths never link, nor do null or zero vectors or ones with missing
    or non-finite components.  Equal vectors are compared once and counted as often as they occur, so a
    vector that a third of all rows share costs one row.  Rows that repeat a vec_id count
    as vectors of their own in ``n_links`` and share their ``component_id``."""
    spark = embeddings.sparkSession
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"),
        F.when(usable() & F.col("label").isNotNull(), as_doubles(embeddings)).alias("v"),
    )
    distinct = staged(
        rows.where("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")),
        "distinct-vectors",
    )
    axes = principal_axes(distinct)

    def turn(batches):
        import pyarrow as pa

        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(2)])
            units = np.empty(len(sizes), object)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = matrix(batch.column(2).take(pa.array(own)))
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                x = x @ axes.get(size, np.eye(size))
                for k, row in zip(own, x):
                    units[k] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()), batch.column(3), batch.column(4),
                 pa.array([float(x[0]) for x in units], pa.float64()), pa.array([x.tobytes() for x in units], pa.binary())],
                ["number", "label", "size", "node", "n", "lead", "unit"],
            )

    label_type = distinct.schema["label"].dataType.simpleString()
    turned = staged(
        distinct.select(F.monotonically_increasing_id().alias("number"), "label", "v", "node", "n").mapInArrow(
            turn, f"number long, label {label_type}, size int, node long, n long, lead double, unit binary"),
        "turned-vectors",
    )

    def pack(batches):
        """Runs of sorted rows with one label and length, as one row each."""
        import pyarrow as pa

        held = []

        def tile():
            made = {
                "tile": held[0]["number"], "label": held[0]["label"], "size": held[0]["size"],
                "low": held[0]["lead"], "high": held[-1]["lead"],
                "nodes": np.array([r["node"] for r in held], "<i8").tobytes(),
                "counts": np.array([r["n"] for r in held], "<i8").tobytes(), "units": b"".join(r["unit"] for r in held),
            }
            held.clear()
            return pa.RecordBatch.from_pylist([made], schema=schema)

        for batch in batches:
            label = batch.schema.field("label").type
            schema = pa.schema([("tile", pa.int64()), ("label", label), ("size", pa.int32()), ("low", pa.float64()),
                                ("high", pa.float64()), ("nodes", pa.binary()), ("counts", pa.binary()), ("units", pa.binary())])
            for row in batch.to_pylist():
                if held and ((row["label"], row["size"]) != (held[0]["label"], held[0]["size"]) or len(held) == TILE_ROWS):
                    yield tile()
                held.append(row)
        if held:
            yield tile()

    parts = max(1, math.ceil(turned.count() / (4 * TILE_ROWS)))
    order = ["label", "size", "lead", "number"]
    tiles = staged(
        turned.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
            pack, f"tile long, label {label_type}, size int, low double, high double, nodes binary, counts binary, units binary"),
        "tiles",
    )
    # Unit vectors with cosine c lie sqrt(2 - 2c) apart, and so their first coordinates at most.
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    a, b = (tiles.select("label", "size", *(F.col(c).alias(f"{c}_{s}") for c in ("tile", "low", "high"))) for s in "ab")
    pairs = a.join(b, ["label", "size"]).where(
        (F.col("tile_a") <= F.col("tile_b")) & (F.col("low_b") - F.col("high_a") <= reach)
        & (F.col("low_a") - F.col("high_b") <= reach)
    ).select("tile_a", "tile_b")
    for s in "ab":
        pairs = pairs.join(
            tiles.select(F.col("tile").alias(f"tile_{s}"), "size", *(F.col(c).alias(f"{c}_{s}") for c in ("nodes", "counts", "units")))
            .drop(*["size"] * (s == "b")), f"tile_{s}")

    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                (na, ca, a), (nb, cb, b) = (
                    (np.frombuffer(row[f"nodes_{s}"], "<i8"), np.frombuffer(row[f"counts_{s}"], "<i8"),
                     np.frombuffer(row[f"units_{s}"]).reshape(-1, row["size"])) for s in "ab")
                i, j = linked_pairs(a, b, least)
                if row["tile_a"] == row["tile_b"]:
                    i, j = i[i != j], j[i != j]
                    links, nodes = np.bincount(i, cb[j], len(na)), na
                else:
                    links = np.concatenate([np.bincount(i, cb[j], len(na)), np.bincount(j, ca[i], len(nb))])
                    nodes, j = np.concatenate([na, nb]), j + len(na)
                roots, own = spanning_roots(i, j, len(nodes)), links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[own]), pa.array(links[own].astype("i8")), pa.array(nodes[roots[own]])],
                    ["node", "links", "other"],
                )

    many = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    found = staged(
        pairs.repartition(many, "tile_a", "tile_b").mapInArrow(compare, "node long, links long, other long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    facts = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select(F.col("label").alias("_label"), F.col("v").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(facts, (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-equal vectors of the ``embeddings`` table."""
    return near_vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
