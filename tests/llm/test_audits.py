"""Comparisons of sources and of tokenizers, and cleaning by lines, against brute force and SQL."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from profitloom.llm import divergence, line_rules, token_alignment
from profitloom.llm.pieces import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n long, term string, rank int"


@pytest.fixture(scope="module")
def mixed_sources():
    """Made-up documents of many sources, with nulls, repeated rows, letters beyond ASCII and texts without terms."""
    rng = random.Random(4)
    words = ["Ärger", "ärger", "İd", "X1y", "的", "it's", "AND", "and", "🙂", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9))]
    rows = []
    for i in range(900):
        source = rng.choice(["a", "a", "a", None, "", "é", *(f"s{k}" for k in range(9))])
        text = " ".join(rng.choice(words[: rng.choice([9, 30, 90])]) for _ in range(rng.randrange(25)))
        rows.append((i, text if i % 50 else None, rng.choice(["x", "x", None, "rare" if i < 60 else "x"]), source, i, "t", 1))
    rows += rows[:40] + [(5000, "12 3", "none", "a", 1, "t", 1), (5001, "", "none", "b", 1, "t", 1)]
    return rows + [(6000, "word " * 300_000 + "Tail", "x", "long", 1, "t", 1)]


def test_divergence_equals_sql(spark, mixed_sources):
    docs = spark.createDataFrame(mixed_sources, DOCS)
    want = duckdb.connect()
    want.register("documents", docs.toArrow())
    want = want.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    for cells in (divergence.STRIPE_CELLS, 50):
        got = divergence.source_divergence(docs, stripe_cells=cells).collect()
        assert sorted(map(tuple, got)) == sorted(want) and {r["part"] for r in got} == {"pair", "term"}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_tree_adds_up_in_small_blocks(monkeypatch):
    monkeypatch.setattr(divergence, "ROW_LEVEL", 2)
    monkeypatch.setattr(divergence, "MOST_SQUARES", 16)
    rng = np.random.default_rng(5)
    cells = rng.integers(1, 9, (11, 37)) * (rng.random((11, 37)) < 0.2)
    empty = rng.integers(0, 4, 11)
    rows, columns = map(rng.permutation(np.argwhere(cells)).T.__getitem__, (0, 1))
    tree = divergence.CountTree(rows, columns, cells.shape)
    full = np.where(cells > 0, cells, empty[:, None])
    for a0, b0 in ((0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)):
        sums = tree.distances(cells[rows, columns], empty, a0, b0)
        for i, j in np.ndindex(sums.shape):
            if 4 * a0 + i < 4 * b0 + j:
                assert sums[i, j] == np.abs(full[4 * a0 + i] - full[4 * b0 + j]).sum()


def brute_alignment(texts: list[str | None]) -> list[tuple]:
    """Whole texts through both libraries; ends compared as sets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    print_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in print_bytes} | {
        chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in print_bytes)}
    rows, pairs = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in b_ids]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        a_ends, b_ends = (np.cumsum([len(x) for x in own]).tolist() for own in (a_bytes, b_bytes))
        links = [(a_ids[i], b_ids[b_ends.index(end)]) for i, end in enumerate(a_ends) if end in set(b_ends)]
        pairs.update(links)
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_i, to_j = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a_ids[i:to_i])) + "|" + ",".join(map(str, b_ids[j:to_j])))
            i, j = to_i, to_j
        rows.append((len(a_ids), len(b_ids), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, own), n in pairs.items():
        best[own] = max(best[own], n)
    return [(n_a, n_b, n_groups, len(links), sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links), digest)
            for n_a, n_b, n_groups, links, digest in rows]


def test_alignment_equals_brute_force(spark):
    rng = random.Random(6)
    odd = [None, "", " ", "\n", "  a  b ", "\n\n x\n", "▁x", "a ▁", "<|endoftext|> <s></s>", "你好 世界", "a b c", "it's\r\n5", "\x00 \x1c a\x1f b",
           "a" * 3000, " " * 33 + "的", "🙂 ok🙂", "x\n y", "x \ny", "x\t\n y\n", "word. " * 3000]
    made = ["".join(rng.choice(["a", "b", "the", "The", " ", " ", "  ", "\n", "\t", "é", "的", ".", "'s", "12", "🙂", "<", "|"]) for _ in range(30))
            for _ in range(3000)]
    texts = odd + made + odd[:9]
    rows = spark.createDataFrame([(i, t, None, None, 7, "own", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    aligned = token_alignment.align_tokens(
        rows, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"),
        ["doc_id", "n", "rank", "text"], with_groups=True)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    scored = token_alignment.score_links(aligned, token_alignment.count_links(aligned), columns)
    got = sorted(scored.select(*columns[:4], "n_links", "n_best", "count_sum", "groups_sha256").collect())
    assert [tuple(r)[1:] for r in got] == brute_alignment(texts)
    none = aligned.limit(0)
    assert token_alignment.score_links(none, token_alignment.count_links(none), columns).count() == 0


def test_line_figures_equal_brute_force(spark):
    rng = random.Random(7)
    words = ["a", "b", "the", "é*", "的|", "w<b>", "x."]
    texts = [None, "", "\n\n", "a b c d e", "a " * 9, "a\x1fb\x0bc", " x \n x \nx\n x ", "word " * 400_000 + "."]
    texts += ["".join(rng.choice(words) + rng.choice("  \n\t") for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += [" ".join(f"w{rng.randrange(9000)}" for _ in range(30_000)) + " x1 x2 x3 x4 x5 x6 y x1 x2 x3 x4 x5 x6"]
    docs = spark.createDataFrame([(i, t, "e", "s", 1, "t", 1) for i, t in enumerate(texts)], DOCS).withColumnRenamed("n", "n_words")
    got = sorted(map(tuple, line_rules.clean_lines(docs, ["doc_id"]).collect()))
    assert len(got) == len(texts)
    for (_, n, chars, symbols, twice, repeated, failed, kept), text in zip(got, texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(*(own[i:] for i in range(5))))
        inside = {i + k for i, run in enumerate(zip(*(own[i:] for i in range(5)))) if runs[run] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (n, chars, symbols, twice, repeated) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert failed == (n < 10 or 100 * repeated > 20 * n) and not (failed and kept)
    assert line_rules.clean_lines(docs.limit(0), ["doc_id", "text"], with_clean=True).count() == 0


def test_lines_that_go_and_texts_that_lose_too_much(spark):
    prose = "The river rose at night, and nobody in the village slept. By morning the bridge was gone."
    page = ["Home | News | Sport | Contact", prose, "We use cookies to improve this site.", "Short heading", "Done.",
            "BUY!!! NOW!!! CHEAP!!! $$$", "„Ja“, sagte er. „Morgen.“", "水位在夜里上涨。"]
    faults = [line_rules.line_fault(x) for x in page]
    assert faults == ["navigation", None, "boilerplate", "punctuation", None, "punctuation", None, None]
    texts = ["\n".join(page), "\n".join([prose, *page[::5] * 3]), prose]
    docs = spark.createDataFrame([(i, t, None, None, 1, "t", 1) for i, t in enumerate(texts)], DOCS)
    rows = line_rules.clean_lines(docs, ["doc_id"], with_clean=True).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in rows] == ["\n".join(x for x, f in zip(page, faults) if not f), prose, prose]
    assert [r["kept"] for r in rows] == [False, False, True]
