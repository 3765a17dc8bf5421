"""Shared-folder helpers: staged tables and plain files next to them."""

from __future__ import annotations

import ctypes
import gc
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from profitloom.session import checkpoint_root

WHITE_SPACE = re.compile(rb"[ \t-\r]")


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder name not used before, under the cluster's shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start
    from the files, whichever executors are lost meanwhile."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str):
    """Arrow file system of ``uri`` and the path inside it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = uri[5:]
    if "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def release_memory() -> None:
    """Give this process's unused memory back to the system.  Python workers outlive their jobs, and many
    of them share an executor's memory."""
    import pyarrow as pa

    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(task):
    """A task for ``mapInArrow`` that gives its memory back when it ends."""

    def run(batches):
        yield from task(batches)
        release_memory()

    return run


def shared_object(spark: SparkSession, value):
    """Send ``value`` to the executors once; returns a function that gives it inside tasks.

    A Python worker unpacks it once and keeps it, with what the object remembers, for its later tasks."""
    import pickle

    from pyspark import cloudpickle

    held = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get():
        own = held.value
        if "value" not in own:
            release_memory()
            own["value"] = pickle.loads(own.pop("packed"))
        return own["value"]

    return get


def with_text(docs: DataFrame, columns: list[str]) -> tuple[DataFrame, int]:
    """``columns`` and, unless it is one of them, ``text``; and the place of ``text`` among them."""
    rows = docs.select(*columns, *["text"] * ("text" not in columns))
    return rows, rows.columns.index("text")


def slices(batch, most_bytes: int = 1 << 21):
    """Row ranges of an Arrow batch with about ``most_bytes`` of data each."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def word_lists(data: bytes, most_bytes: int = 1 << 20):
    """Words between ASCII white space, as lists from about ``most_bytes`` of ``data`` each."""
    at = 0
    while at < len(data):
        found = WHITE_SPACE.search(data, at + most_bytes)
        end = found.start() if found else len(data)
        yield data[at:end].split()
        at = end
