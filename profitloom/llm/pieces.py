"""SentencePiece byte-pair encoding by a table of prefixes, and its decoding.

Every prefix of a word has exactly one last token in its encoding: of the tokens
that end there, the one whose left neighbour, the last token of the prefix before
it, is a pair that merging would leave apart.  An automaton finds the tokens that
end at each place, the table keeps one token per prefix, and the ids are read from
the end of the word backwards.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
from array import array

from pyspark.sql import DataFrame, SparkSession

from profitloom.llm.storage import shared_object, slices, tidy, with_text

SPACE = "\u2581"
CACHED_WORDS = 150_000
CACHED_PAIRS = 300_000


class PieceModel:
    """A SentencePiece BPE vocabulary with byte fallback, an added leading space and no other normalisation."""

    def __init__(self, serialized: bytes, cached_words: int = CACHED_WORDS):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto.FromString(serialized)
        norm, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        self.text = [p.piece for p in model.pieces]
        self.score = [p.score for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.plain = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else p.piece.replace(SPACE, " ").encode()
                      for p in model.pieces]
        for byte, i in self.bytes.items():
            self.plain[i] = bytes([byte])
        self.names = [str(i) for i in range(len(self.text))]
        self.size = array("i", map(len, self.text))
        # The two tokens that merging joins into each token; -1 if it has not been looked up, the token itself if none.
        self.halves = array("i", [-1]) * len(self.text), array("i", [-1]) * len(self.text)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, i in self.ids.items():  # runs of spaces are merged apart
            if (len(piece) == 1 or piece.strip(SPACE)) and self._find_halves(piece, i):
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.apart: dict[tuple[int, int], bool] = {}
        self.cached_words = cached_words
        # Words met lately, and those of the time before: what stays in use moves on, the rest is dropped.
        self.words: dict[str, tuple[int, ...]] = {}
        self.older_words: dict[str, tuple[int, ...]] = {}

    def _find_halves(self, piece: str, i: int) -> bool:
        """Remember which two tokens merging joins into the token.  False if merging never builds it."""
        parts = self.merged(piece, stop=2)
        if len(parts) == 1:
            self.halves[0][i] = self.halves[1][i] = i
            return True
        a, b = (self.ids.get(part, -1) for part in parts) if len(parts) == 2 else (-1, -1)
        for half in (a, b):
            if half < 0 or self.halves[0][half] < 0 and not self._find_halves(self.text[half], half):
                return False
        self.halves[0][i], self.halves[1][i] = a, b
        return True

    def _edge(self, token: int, halves: array) -> list[tuple[str, float]]:
        """Pieces that stood at one edge of the token while merging built it, smallest first, each with the
        score of the merge that took it up."""
        pieces = [(self.text[token], -math.inf)]
        while (half := halves[token]) != token:
            pieces.append((self.text[half], self.score[token]))
            token = half
        return pieces[::-1]

    def merged(self, text: str, stop: int = 1) -> list[str]:
        """Pieces of ``text`` by merging step by step, down to ``stop`` pieces at least: the
        best-scored pair first, the leftmost of equals."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.ids:
                heapq.heappush(heap, (-self.score[self.ids[both]], i, both))

        for i in range(len(parts)):
            offer(i)
        left = len(parts)
        while heap and left > stop:
            _, i, both = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            left -= 1
            gone = after[i]
            parts[i], parts[gone] = both, None
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joint text gives these two tokens back.

        Merges run from the best score to the worst, so the pieces that face each other at the seam
        at any time are known; none of these pairs may merge before one of the two is taken up."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= CACHED_PAIRS:
                self.apart.clear()
            ids, score = self.ids, self.score
            ends, starts = self._edge(left, self.halves[1]), self._edge(right, self.halves[0])
            i = j = 0
            known = True
            while True:
                (a, a_taken), (b, b_taken) = ends[i], starts[j]
                joint = ids.get(a + b)
                if joint is not None and score[joint] > a_taken and score[joint] >= b_taken:
                    known = False
                    break
                if a_taken == b_taken == -math.inf:
                    break
                if a_taken >= b_taken:
                    i += 1
                else:
                    j += 1
            self.apart[left, right] = known
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a text whose only space marks, if any, lead it."""
        lead = len(word) - len(word.lstrip(SPACE))
        if lead > 1:  # the last space may join the word; the others only join each other
            ids = self.encode_word(word[lead - 1 :])
            spare = lead - 1 + (self.text[ids[0]] == SPACE)
            return (*(self.ids[p] for p in self.merged(SPACE * spare)), *ids[spare - lead + 1 :])
        last: list[int | None] = [None] * len(word)
        if not self.characters.issuperset(word):
            last = [None if c in self.characters else -1 for c in word]  # not in the vocabulary: written as bytes
        apart, stay_apart, sizes = self.apart, self.stay_apart, self.size
        for end, token in self.automaton.iter(word):
            if last[end] is None:
                size = sizes[token]
                if end < size:
                    last[end] = token
                    continue
                before = last[end - size]
                if before is not None:
                    known = before < 0 or apart.get((before, token))
                    if known or known is None and stay_apart(before, token):
                        last[end] = token
        ids: list[int] = []
        end = len(word) - 1
        while end >= 0:
            token = last[end]
            if token < 0:
                ids.extend(self.bytes[b] for b in reversed(word[end].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= len(self.text[token])
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids.

        No piece but a run of spaces holds a space after another character, and none holds
        a line break, so the stretches between them are encoded on their own; frequent ones are remembered."""
        if not text:
            return []
        ids: list[int] = []
        if len(self.words) >= self.cached_words:
            self.words, self.older_words = {}, self.words
        words, line_break = self.words, self.bytes[10]
        for nth, line in enumerate((" " + text).replace(" ", SPACE).split("\n")):
            if nth:
                ids.append(line_break)
            head, *rest = line.split(SPACE)
            spaces = 1
            if head:
                ids.extend(words.get(head) or self._remember(head))
            for word in rest:
                if not word:
                    spaces += 1
                    continue
                word = SPACE * spaces + word
                spaces = 1
                ids.extend(words.get(word) or self._remember(word))
            if spaces > 1:
                ids.extend(self._remember(SPACE * (spaces - 1)))
        return ids

    def _remember(self, word: str) -> tuple[int, ...]:
        ids = self.older_words.get(word)
        if ids is None:
            ids = self.encode_word(word) if word.strip(SPACE) else tuple(self.ids[p] for p in self.merged(word))
        if len(word) < 64:
            self.words[word] = ids
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """UTF-8 text of ids, without the leading space that encoding adds."""
        plain = self.plain
        data = b"".join([plain[i] for i in ids])
        return data[1:] if data[:1] == b" " else data


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, columns: list[str], with_ids: bool = False,
                  cached_words: int = CACHED_WORDS) -> DataFrame:
    """``columns`` of every row with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of its ``text``,
    and the ``ids`` themselves if asked for.

    The digests are of the decimal ids joined by commas and of the decoded text in UTF-8.  A null
    text counts as empty: no ids.  ``model`` is a serialized SentencePiece model; its tables are built once and sent to each executor.
    Fewer ``cached_words`` take less memory and more time."""
    from pyspark.sql.types import StructType

    shared = shared_object(docs.sparkSession, PieceModel(model, cached_words))
    rows, place = with_text(docs, columns)
    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    schema = StructType([*docs.select(*columns).schema, *StructType.fromDDL(made)])

    def encode(batches):
        import pyarrow as pa

        pieces = shared()
        names = pieces.names
        for batch in (some for whole in batches for some in slices(whole)):
            counts, hashes, decoded, kept = [], [], [], []
            for text in batch.column(place):
                ids = pieces.encode(text.as_py() or "")
                counts.append(len(ids))
                hashes.append(hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest())
                decoded.append(hashlib.sha256(pieces.decode(ids)).hexdigest())
                if with_ids:
                    kept.append(pa.array(ids, pa.int32()))
            made = [pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())]
            if with_ids:
                made.append(pa.array([x.to_numpy() for x in kept], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], *made], schema.names)

    return rows.mapInArrow(tidy(encode), schema)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every row of ``documents``, as digests."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
