"""Cleaning of whole texts line by line, and rejection of those that lose too much.

Every line is judged on its own: lines without a sentence, lines full of marks, rows of menu entries and
standing notices go.  What is left of a text is its cleaned form; a text that keeps too little, or that
is very short or repeats itself, is rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from profitloom.llm.storage import slices, with_text, word_lists

MOST_LOST = 0.4  # share of a text's word characters that may go with its lines
MOST_MARKS = 0.2  # share of ASCII marks among a line's word characters
WORDS_OF_ENTRY = 4  # menu entries are shorter than this on average
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words

SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*(?:\s|$)|[。！？؟।]")
MENU_MARKS = frozenset("|»›>•·/")
MENU_BAR = re.compile(r"(?:^|\s)[|»›>•·/]+(?=\s|$)")
NOTICE_CHARS = 300  # longer lines may mention such a phrase
# Phrases of notices that sites repeat on their pages.
NOTICE = re.compile(
    r"all rights reserved|cookie policy|uses? cookies|accept cookies|privacy policy|terms of (?:use|service)|"
    r"enable javascript|skip to (?:main )?content|sign up for our|subscribe to our|follow us on|click here|lorem ipsum")

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
# ASCII white space and the bytes that continue a character: what is left has one byte for each character of a word.
NOT_COUNTED = WHITE + bytes(range(0x80, 0xC0))


def line_fault(line: str) -> str | None:
    """The rule that a line with a word fails: ``navigation``, ``boilerplate``, ``punctuation``, or None."""
    bars = 0 if MENU_MARKS.isdisjoint(line) else len(MENU_BAR.findall(line))
    if bars > 1 and len(line.split()) - bars < WORDS_OF_ENTRY * (bars + 1):
        return "navigation"
    if len(line) <= NOTICE_CHARS and NOTICE.search(line.lower()):
        return "boilerplate"
    data = line.encode()
    marks = len(data) - len(data.translate(None, MARKS))
    if marks - 1 > MOST_MARKS * word_chars(data) or not SENTENCE_END.search(line):
        return "punctuation"
    return None


def word_chars(data: bytes) -> int:
    """Characters of a UTF-8 text that are not ASCII white space."""
    return len(data.translate(None, NOT_COUNTED))


def repeated_words(data: bytes) -> tuple[int, int]:
    """Words of a text, and how many of them lie in a run of five words that the text has twice or more."""
    numbers = defaultdict(count().__next__)
    parts = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in word_lists(data)]
    ids = np.concatenate([np.zeros(0, np.int64), *parts])
    if len(ids) <= WINDOW:
        return len(ids), 0
    runs, span = ids, len(numbers)
    for k in range(1, WINDOW):
        if span * len(numbers) >= 1 << 62:  # number the runs anew, so that each keeps a number of its own
            known, runs = np.unique(runs, return_inverse=True)
            span = len(known)
        runs, span = runs[:-1] * len(numbers) + ids[k:], span * len(numbers)
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    if not same.any():
        return len(ids), 0
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    edges = np.bincount(twice, minlength=len(ids) + 1) - np.bincount(twice + WINDOW, minlength=len(ids) + 1)
    return len(ids), int(np.count_nonzero(np.cumsum(edges)))


def clean_text(text: str) -> tuple[str, dict]:
    """A text without the lines that fail a rule, and its figures."""
    data = text.encode()
    chars, (n_words, n_repeated) = word_chars(data), repeated_words(data)
    seen, twice, left, removed = set(), 0, [], 0
    for line in text.split("\n"):
        inner = line.strip(WHITE.decode())
        if inner:
            twice += line in seen
            seen.add(line)
            if line_fault(line):
                removed += word_chars(inner.encode())
                continue
        left.append(line)
    failed = n_words < LEAST_WORDS or 100 * n_repeated > MOST_REPEATED * n_words
    return "\n".join(left), {
        "n_words": n_words, "word_chars": chars, "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": twice, "n_repeat_words": n_repeated, "base_failed": failed,
        "kept": not failed and removed <= MOST_LOST * chars,
    }


def clean_lines(docs: DataFrame, columns: list[str], with_clean: bool = False) -> DataFrame:
    """``columns`` of every row with the figures of its whole ``text``, and ``clean_text`` if asked for.

    ``n_words`` counts runs without ASCII white space, ``word_chars`` their characters, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words in runs of five
    that the text has twice or more.  ``base_failed`` marks texts under ten words or with over 20% of such repeats.
    ``kept`` is false for them and for texts that lose over 40% of their word characters with the lines that
    ``line_fault`` names.  A null text counts as empty: zeros, ``base_failed``, an empty clean text."""
    rows, place = with_text(docs, columns)
    made = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    schema = StructType([*docs.select(*columns).schema, *StructType.fromDDL(made + ", clean_text string" * with_clean)])

    def clean(batches):
        for batch in (some for whole in batches for some in slices(whole)):
            found = [clean_text(text.as_py() or "") for text in batch.column(place)]
            figures = pa.RecordBatch.from_pylist([x for _, x in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], *figures.columns, *[pa.array([x for x, _ in found])] * with_clean], schema.names)

    return rows.mapInArrow(clean, schema)


def document_line_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures and verdict of every row of ``documents`` after cleaning by lines."""
    return clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
