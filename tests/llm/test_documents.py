"""Document operators against brute force, the tokenizer libraries and held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitloom.llm import language_id, mixing, near_texts, pieces, quality, token_files

DOCS = "doc_id long, text string, lang string, source string, size int"
ODD = [None, "", " ", "  a  b ", "\n\n x\n", "▁x ▁▁y", "你好 世界", "é́ Ñ.", "İ*", "a" * 3000, " " * 33 + "的", "<s> <unk>", "🙂 ok🙂"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate([*ODD, ODD[3]])] + [(3, ODD[3], "en", "a", 1)], DOCS)


def test_pieces_equal_the_library():
    import sentencepiece

    raw = pieces.tokenizer_file("piece_bpe_32k.model")
    own, library = pieces.PieceModel(raw), sentencepiece.SentencePieceProcessor(model_proto=raw)
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(rng.choice("ab the\n ▁é的.*🙂") for _ in range(30)) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids).encode(), repr(text)


def test_token_files_hold_every_document_in_order(spark, odd):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        raw = f.read()
    library, start, want = Tokenizer.from_str(raw), 0, []
    for row in sorted(odd.collect(), key=lambda r: (r["doc_id"], r["text"] or "")):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        want.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.read_token_files(token_files.write_token_files(odd, raw, 2, shards=3))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want
    assert token_files.read_token_files(token_files.write_token_files(odd.limit(0), raw, 2)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 40)), None, rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(400)]
    rows += [(7, None, None, "b", 1), (None, "x y", None, "d", 1)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    for _, own in itertools.groupby(sorted(got, key=lambda r: r["source"] or "~"), key=lambda r: r["source"]):
        own = list(own)
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    total = sum(r["size"] for r in got)
    assert abs(sum(r["taken"] for r in got) - 1.5 * total) <= 5
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    dealt = mixing.split_quotas(np.array([5, 0, 90]), 7, 1)
    assert dealt.sum(axis=0).tolist() == [5, 0, 90] and set(dealt.sum(axis=1)) <= {13, 14}


def test_every_shard_holds_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    docs = spark.range(100_000).selectExpr(
        "id doc_id", "repeat('w ', 10) text", "if(id % 3 = 0, 'a', concat('b', id % 5)) source")
    mixed = mixing.mix_sources(docs, weights=(1,))  # a third of all words is due a sixth of the mix
    rows = mixed.selectExpr("source", "size", "explode(shards) shard").groupBy("shard").agg(
        F.sum("size").alias("words"), F.sum(F.expr("if(source = 'a', size, 0)")).alias("own")).collect()
    assert abs(len(rows) - 300) < 15 and abs(sum(r["words"] for r in rows) - 1_500_000) < 100
    assert all(0.4 / 6 < r["own"] / r["words"] < 1.6 / 6 for r in rows)


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 60, 200]))] for _ in range(60)]
    for base in texts[:20]:  # copies with a few words changed, and copies of copies
        for _ in range(4):
            copy = list(rng.choice([base, texts[-1]]))
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(copy)
    rows = [(i, " ".join(t), None, None, 1) for i, t in enumerate(texts)] + [(900, None, None, None, 1), (901, " ", None, None, 1)]
    sets = [{tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r["group_id"] for r in near_texts.near_text_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == dict(enumerate(group)) | {900: 900, 901: 901}


def test_models_hold_on_unseen_documents(spark, sf001, odd):
    got = language_id.document_languages(spark, sf001)
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    unseen = got.where("held_out").join(langs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in unseen]) > 0.95
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    unseen = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in unseen]) > 0.95
    model = language_id.LanguageModel(["x", "y"])
    signs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(["½ 20", "²", "①", "Ⅷ _", "a²"])], DOCS)
    signs = language_id.identify_languages(signs, model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in signs] == [True] * 4 + [False]
    named = language_id.identify_languages(odd, model, ["doc_id"]).collect()
    assert len(named) == odd.count() and {r["lang_pred"] for r in named if r["doc_id"] < 3} == {"und"}


def test_digest_of_ids(spark, odd):
    row = pieces.encode_pieces(odd.where("doc_id = 1"), pieces.tokenizer_file("piece_bpe_32k.model"), ["doc_id"]).first()
    assert row["n_tokens"] == 0 and row["ids_sha256"] == hashlib.sha256(b"").hexdigest()
