"""Token ids in flat binary files that can be memory-mapped.

A shard is three files: ``ids`` holds unsigned integers of the smallest width that
fits the vocabulary, ``offsets`` the 64-bit start of each document in it and, last,
its length, and ``docs`` the 64-bit document ids.  Shards cover ascending ranges of
document ids; prefix sums of their lengths give each shard's place in the whole.
"""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitloom.llm.storage import file_system, new_folder, shared_object, slices, staged

CACHED_WORDS = 500_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII marks but the apostrophe, which begins word endings
# Byte-level models write bytes as letters: those that print as themselves, the others from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


class WordTokenizer:
    """Encodes whole texts with a byte-level ``tokenizers`` file that drops white space and letter case.

    Spaces and line breaks separate tokens for good, and so does the end of a word's last run of letters or
    digits before closing marks.  The parts between are encoded on their own, and the ids of
    frequent words and parts are remembered as bytes."""

    def __init__(self, serialized: str, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(serialized)
        self.dtype = dtype
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text in the shard's integer type, without special tokens added."""
        words, parts = self.words, self.parts
        if len(words) > CACHED_WORDS:
            words.clear()
        if len(parts) > CACHED_WORDS:
            parts.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        cut = {word: word_parts(word) for own in split for word in own if word not in words}
        self._encode_parts(list({part for pair in cut.values() for part in pair if part not in parts}))
        for word, (stem, marks) in cut.items():
            words[word] = parts[stem] + parts[marks]
        return [b"".join([words[word] for word in own]) for own in split]

    def _encode_parts(self, new: list[str]) -> None:
        """Remember the ids of parts.  Plain Latin letters need no normalising or splitting: they go straight
        to the merge model, byte by byte in its own alphabet."""
        import numpy as np

        merge, rest = self.tokenizer.model.tokenize, []
        for part in new:
            if part.isalpha() and (part.isascii() or max(part) < "\u0100"):
                ids = [x.id for x in merge(part.lower().encode().decode("latin-1").translate(BYTE_LETTERS))]
                self.parts[part] = np.array(ids, self.dtype).tobytes()
            else:
                rest.append(part)
        for at in range(0, len(rest), 10_000):
            some = rest[at : at + 10_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.parts[part] = np.array(found.ids, self.dtype).tobytes()


def word_parts(word: str) -> tuple[str, str]:
    """A word up to its last letter or digit, in lower case if it is ASCII, and the marks after it."""
    stem = word.rstrip(MARKS)
    if "<|" in word or not stem or not stem[-1].lower()[-1].isalnum():
        return word, ""
    return stem.lower() if stem.isascii() else stem, word[len(stem) :]


def token_type(serialized: str) -> str:
    """The smallest unsigned little-endian type that holds every id of the vocabulary."""
    from tokenizers import Tokenizer

    size = Tokenizer.from_str(serialized).get_vocab_size(with_added_tokens=True)
    return "<u2" if size <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      shards: int | None = None) -> DataFrame:
    """Encode ``text`` of every row of ``docs``, end each document with ``end_id``, and write shards
    in ascending ``doc_id`` order; returns one row per shard with its path, sizes and ``base``,
    the number of ids in all shards before it.

    A null text counts as empty and a null doc_id comes first; rows that repeat a doc_id stand side by
    side, ordered by text.  ``tokenizer`` is the content of a ``tokenizers`` file.  A shard's files have
    fresh names and count only once the returned table, written as a whole, names them; a task that is
    run again leaves unused files at most."""
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dtype = token_type(tokenizer)
    shared = shared_object(spark, WordTokenizer(tokenizer, dtype))
    schema = "shard string, dtype string, first_doc long, n_docs long, n_ids long"

    def write(batches):
        import numpy as np
        import pyarrow as pa

        words, shard, outs = None, f"{folder}/{uuid.uuid4().hex}", {}
        first, n_docs, at, end = None, 0, 0, np.array([end_id], dtype).tobytes()
        for batch in batches:
            if words is None:
                os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
                words = shared()
                fs, path = file_system(shard)
                fs.create_dir(path, recursive=True)
                outs = {name: fs.open_output_stream(f"{path}/{name}") for name in ("ids", "offsets", "docs")}
                first = batch.column(0)[0].as_py()
            for some in slices(batch):
                found = [x + end for x in words.encode([x or "" for x in some.column(1).to_pylist()])]
                sizes = np.array([len(x) // len(end) for x in found], "<i8")
                starts = at + np.cumsum(sizes) - sizes
                outs["ids"].write(b"".join(found))
                outs["offsets"].write(starts.astype("<i8").tobytes())
                # The smallest 64-bit number stands for a missing id.
                outs["docs"].write(some.column(0).fill_null(np.iinfo("i8").min).to_numpy().astype("<i8").tobytes())
                at += int(sizes.sum())
                n_docs += len(found)
        if outs:
            outs["offsets"].write(np.array([at], "<i8").tobytes())
            for out in outs.values():
                out.close()
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "dtype": dtype, "first_doc": first, "n_docs": n_docs, "n_ids": at}],
                schema=pa.schema([("shard", pa.string()), ("dtype", pa.string()), ("first_doc", pa.int64()),
                                  ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    written = staged(ordered.mapInArrow(write, schema), "token-shards")
    # One row per shard: a small table whatever the corpus.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the shards: ``doc_id``, its ``start`` among all ids, ``n_tokens``, the
    CRC-32 of its ids as 32-bit little-endian integers, and the ``ids`` themselves if asked for.
    Files are memory-mapped where the folder is mounted."""
    made = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches):
        import numpy as np
        import pyarrow as pa
        from pyarrow import fs as arrow_fs

        def open_file(uri):
            fs, path = file_system(uri)
            return pa.memory_map(path) if isinstance(fs, arrow_fs.LocalFileSystem) else fs.open_input_file(path)

        for batch in batches:
            for row in batch.to_pylist():
                with (open_file(f"{row['shard']}/ids") as ids, open_file(f"{row['shard']}/offsets") as offsets,
                      open_file(f"{row['shard']}/docs") as docs):
                    width = np.dtype(row["dtype"]).itemsize
                    last = np.frombuffer(offsets.read_buffer(8), "<i8")
                    for at in range(0, row["n_docs"], 4096):
                        n = min(4096, row["n_docs"] - at)
                        edges = np.concatenate([last, np.frombuffer(offsets.read_buffer(8 * n), "<i8")])
                        last, names = edges[-1:], np.frombuffer(docs.read_buffer(8 * n), "<i8")
                        found = []
                        for size in np.diff(edges).tolist():
                            found.append(np.frombuffer(ids.read_buffer(width * size), row["dtype"]).astype("<u4"))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names, pa.int64(), mask=names == np.iinfo("i8").min),
                             pa.array(edges[:-1] + row["base"]), pa.array(np.diff(edges)),
                             pa.array([zlib.crc32(x) for x in found], pa.int64()),
                             *([pa.array([x.astype("i8") for x in found], pa.list_(pa.int64()))] if with_ids else [])],
                            ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids],
                        )

    return shards.repartition(max(1, shards.count())).mapInArrow(read, made)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every row of ``documents`` to files and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, tokenizer, end_id=2))
