"""Approximate nearest neighbours by an index of pivot permutations.

Each vector is represented by the order of its nearest pivots and posted, with the
pivot's place in that order, in the inverted file of each of them.  A query walks the
files of its own nearest pivots, ranks vectors by the footrule distance of the two
orders, and measures true distances for the best of them only.

The index is built once, in shards of bounded size that are stored; blocks of queries are sent to every shard.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitloom.llm.storage import staged
from profitloom.llm.vectors import as_doubles, usable

PIVOTS = 256
# Nearest pivots by which a vector is posted, and those whose files a query walks.
POSTED = 64
WALKED = 32
SHARD_BYTES = 8 << 20
QUERY_BYTES = 1 << 20
# Share of a shard's vectors, and the least number of them, whose true distance is measured.
MEASURED = 0.2
MEASURED_LEAST = 500
NO_ID = np.iinfo("i8").min


def pivot_order(x: np.ndarray, pivots: np.ndarray, most: int) -> np.ndarray:
    """Numbers of each row's ``most`` nearest pivots, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * x @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :most]


class PivotIndex:
    """One shard: its different vectors, the ids that share each, and the inverted files of its pivots.

    ``arrays`` is all of it, to be stored and opened again."""

    TYPES = {"ids": "<i8", "id_starts": "<i8", "vectors": "<f8", "pivots": "<i4", "rows": "<i4", "places": "u1", "starts": "<i8"}

    def __init__(self, arrays: dict[str, np.ndarray], size: int):
        self.arrays = arrays
        self.vectors = arrays["vectors"].reshape(-1, size)
        self.pivots = self.vectors[arrays["pivots"]]
        self.width = min(POSTED, len(self.pivots))

    @classmethod
    def build(cls, ids: np.ndarray, x: np.ndarray) -> PivotIndex:
        """Index every row; pivots are vectors at even steps through the sorted different ones."""
        by_id = np.argsort(ids, kind="stable")
        x, ids = x[by_id] + 0.0, ids[by_id]
        keys = np.ascontiguousarray(x).view(np.dtype((np.void, x.shape[1] * 8))).ravel()
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        members = np.argsort(group, kind="stable")  # of each group, by id
        distinct = x[first]
        pivots = np.unique(np.linspace(0, len(first) - 1, PIVOTS).astype("i4"))
        orders = pivot_order(distinct, distinct[pivots], POSTED)
        flat = orders.ravel().astype("u2")
        by_pivot = np.argsort(flat, kind="stable")
        rows, places = np.divmod(by_pivot, orders.shape[1])
        return cls({
            "ids": ids[members], "id_starts": np.searchsorted(group[members], np.arange(len(first) + 1)),
            "vectors": distinct, "pivots": pivots, "rows": rows, "places": places,
            "starts": np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1)),
        }, x.shape[1])

    def packed(self) -> list[bytes]:
        return [np.ascontiguousarray(self.arrays[name], kind).tobytes() for name, kind in self.TYPES.items()]

    @classmethod
    def opened(cls, packed: list[bytes], size: int) -> PivotIndex:
        return cls({name: np.frombuffer(x, kind) for (name, kind), x in zip(cls.TYPES.items(), packed)}, size)

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Of every vector, what the pivots shared with a query take off the largest footrule distance."""
        shared, starts = np.zeros(len(self.vectors), np.int32), self.arrays["starts"]
        for place, pivot in enumerate(order):
            own = slice(starts[pivot], starts[pivot + 1])
            shared[self.arrays["rows"][own]] += self.width - np.abs(self.arrays["places"][own].astype("i4") - place)
        return shared

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[np.ndarray]:
        """The ``k`` nearest rows found for each query: query ids, a number for each query vector, row ids, distances."""
        ids, id_starts = self.arrays["ids"], self.arrays["id_starts"]
        measured = min(len(self.vectors), max(MEASURED_LEAST, math.ceil(MEASURED * len(self.vectors))))
        out = [], [], [], []
        for query_id, v, order in zip(query_ids, queries, pivot_order(queries, self.pivots, WALKED)):
            some = np.argpartition(-self.closeness(order), measured - 1)[:measured]
            far = np.sqrt(((self.vectors[some] - v) ** 2).sum(axis=1))
            bar = np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)]  # one more: the query itself may be there
            near = []
            for d, g in zip(far[far <= bar], some[far <= bar]):
                same = ids[id_starts[g] : id_starts[g + 1]]
                near.extend((d, i) for i in same[same != query_id][:k])
            near = sorted(near)[:k]
            out[0].extend([query_id] * len(near))
            out[1].extend([zlib.crc32(v.tobytes())] * len(near))
            out[2].extend(i for _, i in near)
            out[3].extend(d for d, _ in near)
        return [np.array(c, t) for c, t in zip(out, ("i8", "i8", "i8", "f8"))]


def _blocks(rows: DataFrame, most_bytes: int, names: list[str], pack) -> DataFrame:
    """Rows dealt by hash into blocks of equally long vectors of at most ``most_bytes``, each made one
    row by ``pack(ids, vectors)``."""

    def width(size):  # short vectors weigh as much as what the index keeps of them
        return 8 * max(size, POSTED)

    def gather(batches):
        import pyarrow as pa

        ids, vectors, size = [], [], None

        def made():
            found = pack(np.array(ids, "<i8"), np.array(vectors, float))
            return pa.RecordBatch.from_arrays(
                [pa.array([size], pa.int32()), *(pa.array([x], pa.binary()) for x in found)], ["size", *names])

        for batch in batches:
            for vec_id, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = v.values.to_numpy(zero_copy_only=False)
                if ids and (len(v) != size or (len(ids) + 1) * width(size) > most_bytes):
                    yield made()
                    ids, vectors = [], []
                size = len(v)
                ids.append(NO_ID if vec_id is None else vec_id)
                vectors.append(v)
        if ids:
            yield made()

    total = rows.agg(F.sum(8 * F.greatest(F.size("v"), F.lit(POSTED)))).first()[0] or 0
    parts = max(1, math.ceil(total / (0.8 * most_bytes)))  # leaves room for uneven dealing
    dealt = rows.select("vec_id", "v").repartition(parts, F.xxhash64("vec_id", "v")).sortWithinPartitions(F.size("v"), "vec_id")
    return dealt.mapInArrow(gather, ", ".join(["size int", *(f"{n} binary" for n in names)]))


def nearest_vectors(embeddings: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for every row that fulfils the column ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double
    precision, ties to the smaller vec_id.  A row is no neighbour of its own vec_id.  Vectors that are null,
    zero or hold missing or non-finite components take no part, and vectors of different
    lengths are no neighbours.  Repeated rows are neighbours each, but one query.

    Every row is indexed and every search goes through the index.  Equal vectors of a shard are ranked as one."""
    rows = embeddings.where(usable()).select(
        F.col("vec_id").cast("long").alias("vec_id"), as_doubles(embeddings).alias("v"), is_query.alias("q"))
    fields = list(PivotIndex.TYPES)
    index = staged(
        _blocks(rows, SHARD_BYTES, fields, lambda ids, x: PivotIndex.build(ids, x).packed())
        .withColumn("shard", F.monotonically_increasing_id()), "pivot-index")
    asked = staged(
        _blocks(rows.where("q").distinct(), QUERY_BYTES, ["query_ids", "queries"], lambda ids, x: [ids.tobytes(), x.tobytes()]),
        "query-blocks")
    # Every block of the query set meets every shard of its vector length.
    numbers = index.select("shard", "size")
    pairs = asked.join(numbers, "size").join(index.drop("size"), "shard")

    def search(batches):
        import pyarrow as pa

        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n].as_py() for name in batch.schema.names}
                shard = PivotIndex.opened([row[name] for name in fields], row["size"])
                queries = np.frombuffer(row["queries"]).reshape(-1, row["size"])
                found = shard.search(queries, np.frombuffer(row["query_ids"], "<i8"), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "query", "vec_id", "score"])

    many = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = pairs.repartition(many, "shard", F.xxhash64("query_ids")).mapInArrow(
        search, "query_id long, query long, vec_id long, score double")
    best = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.nullif("query_id", F.lit(int(NO_ID))).alias("query_id"), "rank",
        F.nullif("vec_id", F.lit(int(NO_ID))).alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors of every row of ``embeddings`` whose vec_id is divisible by 100."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
