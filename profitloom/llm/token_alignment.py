"""How the tokens of two tokenizers line up in the same texts.

The ends of both tokenizers' tokens, counted in bytes, are dictionaries from end to token; the ends
that both have, in order, cut the two id lists into groups that cover the same bytes.  Tokens that
end together are linked, and a pair of ids counts as often as the corpus links it.

Both tokenizers always begin a new token at a single space or line break between other characters,
so texts are cut there and the groups of frequent stretches are remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from profitloom.llm.pieces import SPACE, tokenizer_file
from profitloom.llm.storage import shared_object, slices, staged, tidy, with_text
from profitloom.llm.token_files import BYTE_LETTERS

CACHED_STRETCHES = 150_000
B_BITS = 24  # a link's code is its A id, shifted, and its B id
# A stretch ends before a single space, and on both sides of a single line break, if other characters
# surround them; longer white space stays with the characters beside it.
_GLUED = r"(?:(?! \S|\n\S)\s+\S*)*"
STRETCH = re.compile(rf"\n(?=\S)| ?\S+{_GLUED}|\s+\S*{_GLUED}")


class TokenAligner:
    """Aligns a byte-level BPE of the ``tokenizers`` library (A) with a SentencePiece BPE with byte fallback (B)."""

    def __init__(self, tokenizer: str, model: bytes):
        self.sources = tokenizer, model
        self.known: dict[str, tuple | None] = {}
        self.a = None

    def __getstate__(self):
        return self.sources

    def __setstate__(self, sources):
        self.__init__(*sources)

    def load(self) -> None:
        """Open both tokenizers; they live in the process that uses them."""
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.a = Tokenizer.from_str(self.sources[0])
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=self.sources[1])
        letters = {chr(BYTE_LETTERS.get(b, b)): b for b in range(256)}
        self.a_bytes = {i: bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
                        for token, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.b.vocab_size())]

    def align(self, texts: list[str | None]) -> list[list[tuple] | None]:
        """For each text the alignment of every stretch of a space and the text; None if the text is empty or
        the tokens of either tokenizer do not give its bytes back.

        A stretch is (its groups as text, numbers of A and B tokens, its links as 64-bit codes), one link a group."""
        if self.a is None:
            self.load()
        stretches = [STRETCH.findall(" " + text) if text else [] for text in texts]
        here = set(chain.from_iterable(stretches))
        if len(self.known) + len(here) > CACHED_STRETCHES:  # those in use stay
            self.known = {x: self.known[x] for x in here & self.known.keys()}
        known = self.known
        new = list(here - known.keys())
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            # The model puts a space before a text; where a stretch has none, a line break keeps it apart.
            spaced = [x[0] == " " for x in some]
            b_ids = self.b.encode([x[1:] if own else "\n" + x for x, own in zip(some, spaced)], num_threads=1)
            for x, own, a, b in zip(some, spaced, self.a_ids(some), b_ids):
                known[x] = self.groups(x.encode(), a, b if own else b[2:])
        found = [[known[x] for x in own] for own in stretches]
        return [own if own and None not in own else None for own in found]

    def a_ids(self, stretches: list[str]) -> list[list[int]]:
        """A ids of each stretch.  A space and letters are one word to A, which its merge model takes as it is."""
        merge, ids, rest = self.a.model.tokenize, [], []
        for x in stretches:
            if x.removeprefix(" ").isalpha() and (x.isascii() or max(x) < "\u0100"):
                ids.append([t.id for t in merge(x.encode().decode("latin-1").translate(BYTE_LETTERS))])
            else:
                rest.append(x)
                ids.append(None)
        others = iter(self.a.encode_batch_fast(rest, add_special_tokens=False))
        return [next(others).ids if own is None else own for own in ids]

    def groups(self, data: bytes, a: list[int], b: list[int]) -> tuple | None:
        """Groups and links of two id lists that both spell ``data``."""
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            return None
        b_ends = dict(zip(accumulate(map(len, b_bytes)), count(1)))
        a_text, b_text = list(map(str, a)), list(map(str, b))
        groups, links, from_a, from_b = [], [], 0, 0
        for to_a, end in enumerate(accumulate(map(len, a_bytes)), 1):
            if end in b_ends:
                to_b = b_ends[end]
                if to_a - from_a == 1 == to_b - from_b:  # most groups: nothing to join
                    groups.append(f"{a_text[from_a]}|{b_text[from_b]}")
                else:
                    groups.append(f"{','.join(a_text[from_a:to_a])}|{','.join(b_text[from_b:to_b])}")
                links.append(a[to_a - 1] << B_BITS | b[to_b - 1])  # no token is empty: only the last two of a group end here
                from_a, from_b = to_a, to_b
        return ";".join(groups), len(a), len(b), array("q", links).tobytes()


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, columns: list[str], with_groups: bool = False) -> DataFrame:
    """``columns`` of every row, how the two tokenizers' ids of a space and its ``text`` line up, and its ``links``.

    ``n_a`` and ``n_b`` count the ids, ``n_groups`` the groups of ids that cover the same bytes,
    ``groups_sha256`` is the digest of the groups as text, like ``a1,a2|b1;a3|b2,b3``, and ``groups`` that text, if
    asked for.  ``links`` are the codes (A id * 2**24 + B id) of token pairs that end together.
    A null or empty text, or one that either tokenizer does not give back byte by byte, has no tokens: zeros,
    an empty digest and no links."""
    shared = shared_object(docs.sparkSession, TokenAligner(tokenizer, model))
    rows, place = with_text(docs, columns)
    made = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>" + ", groups string" * with_groups
    schema = StructType([*docs.select(*columns).schema, *StructType.fromDDL(made)])

    def align(batches):
        aligner = shared()
        for batch in (some for whole in batches for some in slices(whole)):
            counts, digests, links, texts = [], [], [], []
            for found in aligner.align(batch.column(place).to_pylist()):
                found = found or []
                own = ";".join([x[0] for x in found])
                digests.append(hashlib.sha256(own.encode()).hexdigest() if found else "")
                links.append(np.frombuffer(b"".join([x[3] for x in found]), np.int64))
                counts.append((sum([x[1] for x in found]), sum([x[2] for x in found]), len(links[-1])))
                if with_groups:
                    texts.append(own)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in links])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], *(pa.array([x[i] for x in counts], pa.int64()) for i in range(3)),
                 pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(links))),
                 *[pa.array(texts, pa.string())] * with_groups], schema.names)

    return rows.mapInArrow(tidy(align), schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each code in ``links`` occurs: one row per ``link``, with ``n``."""

    def add(batches):
        held = []
        for batch in batches:
            held.append(np.unique(batch.column(0).flatten().to_numpy(), return_counts=True))
            if sum(len(x) for x, _ in held) > 1 << 21:
                held = [merged(held)]
        codes, n = merged(held)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["link", "n"])

    def merged(held):
        codes = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in held)])
        codes, at = np.unique(codes, return_inverse=True)
        n = np.zeros(len(codes), np.int64)
        np.add.at(n, at, np.concatenate([np.zeros(0, np.int64), *(x for _, x in held)]))
        return codes, n

    return aligned.select("links").mapInArrow(tidy(add), "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row with ``n_links``, ``n_best`` (links whose id pair is the most frequent of its
    B id, ties included) and ``count_sum`` (the sum of the pairs' counts).

    The counts are sent to every executor.  Of two tokens that end together, one ends with the other, so there are
    fewer pairs than bytes in both vocabularies, however large the corpus is."""
    same_b = Window.partitionBy(F.col("link").bitwiseAND((1 << B_BITS) - 1))
    table = counts.withColumn("best", F.col("n") == F.max("n").over(same_b)).toArrow()
    order = np.argsort(table["link"].to_numpy())
    shared = shared_object(aligned.sparkSession, tuple(table[c].to_numpy()[order] for c in ("link", "n", "best")))
    schema = StructType([*aligned.select(*columns).schema, *StructType.fromDDL("n_links long, n_best long, count_sum long")])

    def score(batches):
        known, n, best = shared()
        for batch in batches:
            links = batch.column(len(columns))
            at = np.searchsorted(known, links.flatten().to_numpy())
            sizes = links.value_lengths().to_numpy()
            edges = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(sizes, pa.int64()),
                 *(pa.array(x[edges[1:]] - x[edges[:-1]]) for x in sums)], schema.names)

    return aligned.select(*columns, "links").mapInArrow(tidy(score), schema)


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    aligned = staged(align_tokens(docs, tokenizer, tokenizer_file("piece_bpe_32k.model"), ["doc_id"]), "aligned-tokens")
    scored = score_links(aligned, count_links(aligned), ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
