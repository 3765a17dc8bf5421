"""How far the sources of each language differ in the words they use.

The counts of a language's terms in its sources form a large, mostly empty matrix.  It is
cut into stripes of terms, and each stripe becomes a K-squared quadtree: a square of cells is
split into four until it is empty or a single cell.  Two sources are compared by walking
the tree for both rows at once.  Squares that are empty for both are never opened: all their
terms have the same difference, so their number is enough.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitloom.llm.storage import staged, word_lists

LEAST_DOCUMENTS = 30
SMOOTHING = 5
LISTED_TERMS = 50
STRIPE_CELLS = 1 << 16
HELD_TERMS = 200_000  # terms that a task counts before it passes the counts on
ROW_LEVEL = 10  # sources are compared in blocks of 2**10
MOST_SQUARES = 1 << 19  # squares looked at together
# Letters stay, A to Z in lower case, and so do all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

COUNTS = "lang string, source string, term string, n long, docs long"
PARTS = "lang string, source string, part string, item string, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term by ``lang`` and ``source``, in partial sums; a row
    with an empty term stands for each language and source, terms or not.  Nulls count as empty text."""

    def flush(terms: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in terms.items():
            own = documents[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                pa.array([t.decode() for t in counts], pa.string()), pa.array(counts.values(), pa.int64()),
                pa.array([own[t] for t in counts], pa.int64()),
            ], ["lang", "source", "term", "n", "docs"])

    def count(batches):
        terms, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(c for c in batch.columns)):
                key = lang.as_py(), source.as_py()
                own, seen, before = terms[key], set(), len(terms[key])
                own[b""] += 0
                for words in word_lists(text.as_py().encode().translate(TERM_BYTES)):
                    own.update(words)
                    seen.update(words)
                documents[key].update(seen)
                held += len(own) - before
                if held > HELD_TERMS:
                    yield from flush(terms, documents)
                    terms, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from flush(terms, documents)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*text).mapInArrow(count, COUNTS)


def smoothed_rate(counts: np.ndarray, total, terms) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / (total + 5 * terms)), exact up to 9 * 10**15 occurrences."""
    whole = total + SMOOTHING * terms
    rate, rest = np.divmod(counts + SMOOTHING, whole)
    for _ in range(3):  # three decimal digits at a time, so that no product leaves 64 bits
        digits, rest = np.divmod(rest * 1000, whole)
        rate = rate * 1000 + digits
    return rate + 1


class CountTree:
    """K-squared quadtree over the nonzero cells of a matrix of counts.

    ``squares[k]`` holds, sorted, the squares of side 2**k that have such a cell."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]):
        self.height, self.width = shape
        order = np.lexsort([columns, rows])
        self.cells = order
        self.squares = [self._place(0, rows[order], columns[order])]
        for level in range(1, ROW_LEVEL + 1):
            self.squares.append(np.unique(self._place(level, rows >> level, columns >> level)))

    def _place(self, level: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return rows * ((self.width >> level) + 1) + columns

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the squares stand in ``squares[level]``, and which of them are there."""
        known, wanted = self.squares[level], self._place(level, rows, columns)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return at, known[at] == wanted

    def distances(self, rates: np.ndarray, empty: np.ndarray, a0: int, b0: int) -> np.ndarray:
        """Sums of absolute differences between each row of block ``a0`` and each later one of block ``b0``.

        ``rates`` are the cells' values in the order given to the tree, ``empty`` each row's value in an
        empty cell."""
        rates, side = rates[self.cells], 1 << ROW_LEVEL
        tall = (min(side, self.height - a0 * side), min(side, self.height - b0 * side))
        sums = np.zeros(tall, np.int64)
        both_empty = np.zeros(tall, np.int64)
        counted = [np.zeros((tall[0] + (1 << k) - 1 >> k, tall[1] + (1 << k) - 1 >> k), np.int64) for k in range(ROW_LEVEL + 1)]
        columns = np.arange((self.width + side - 1) >> ROW_LEVEL)
        todo = [(ROW_LEVEL, np.full(len(columns), a0), np.full(len(columns), b0), columns)]
        while todo:
            level, a, b, c = todo.pop()
            if len(a) > MOST_SQUARES:
                half = len(a) // 2
                todo += [(level, a[:half], b[:half], c[:half]), (level, a[half:], b[half:], c[half:])]
                continue
            at_a, in_a = self.find(level, a, c)
            at_b, in_b = self.find(level, b, c)
            here = a - (a0 << ROW_LEVEL - level), b - (b0 << ROW_LEVEL - level)
            none = ~(in_a | in_b)
            wide = np.minimum((c + 1) << level, self.width) - (c << level)
            np.add.at(counted[level], (here[0][none], here[1][none]), wide[none])
            if level == 0:
                x = np.where(in_a, rates[at_a], empty[a])
                y = np.where(in_b, rates[at_b], empty[b])
                np.add.at(sums, (here[0][~none], here[1][~none]), np.abs(x - y)[~none])
                continue
            a, b, c, level = a[~none], b[~none], c[~none], level - 1
            corner = np.arange(8)[:, None]
            a, b, c = (2 * x + (corner >> bit & 1) for bit, x in enumerate((a, b, c)))
            inside = (a << level < self.height) & (b << level < self.height) & (c << level < self.width)
            inside &= a < b if level == 0 else a <= b
            todo.append((level, a[inside], b[inside], c[inside]))
        for level, squares in enumerate(counted):
            both_empty += squares.repeat(1 << level, 0)[: tall[0]].repeat(1 << level, 1)[:, : tall[1]]
        own = empty[a0 * side :][: tall[0]], empty[b0 * side :][: tall[1]]
        return sums + both_empty * np.abs(own[0][:, None] - own[1][None])


def compare_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A stripe's share of each pair of sources, and each source's terms that it uses more than its language."""
    table = pa.Table.from_batches(batches)
    term = table["term"].to_numpy(zero_copy_only=False)
    source, n = table["source"].to_numpy(zero_copy_only=False), table["n"].to_numpy()
    heads = np.flatnonzero(term == "")
    heads = heads[np.argsort(source[heads])]
    names, totals, terms = source[heads], n[heads], int(table["kept"].to_numpy()[heads[0]])
    lang, cells = table["lang"][0].as_py(), np.flatnonzero(term != "")

    def part(name: str, sources: np.ndarray, items: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        size = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * size, pa.string()), pa.array(sources, pa.string()), pa.array([name] * size, pa.string()),
             pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])

    if not terms:  # nothing to compare: all pairs are equal
        for i, name in enumerate(names):
            others = np.delete(names, i)
            yield part("pair", np.full(len(others), name, object), others, np.zeros(len(others), np.int64))
    if not len(cells):
        return
    row, counts = np.searchsorted(names, source[cells]), n[cells]
    words, column = np.unique(term[cells], return_inverse=True)
    rates = smoothed_rate(counts, totals[row], terms)

    of_lang = np.zeros(len(words), np.int64)
    np.add.at(of_lang, column, counts)
    above = rates - smoothed_rate(of_lang, totals.sum(), terms)[column]
    order = np.lexsort([column, -above, row])
    order = order[above[order] > 0]
    first = np.searchsorted(row[order], np.arange(len(names)))
    order = order[np.arange(len(order)) - first[row[order]] < LISTED_TERMS]
    yield part("term", names[row[order]], words[column[order]], above[order])

    # Terms that the same number of sources use stand together, so that empty cells form large squares.
    together = np.argsort(np.argsort(-np.bincount(column), kind="stable"))
    tree = CountTree(row, together[column], (len(names), len(words)))
    unused = smoothed_rate(np.zeros(len(names), np.int64), totals, terms)
    blocks = range((len(names) + (1 << ROW_LEVEL) - 1) >> ROW_LEVEL)
    for a0 in blocks:
        for b0 in blocks[a0:]:
            sums = tree.distances(rates, unused, a0, b0)
            a, b = np.nonzero(np.ones_like(sums, bool) if a0 < b0 else np.triu(np.ones_like(sums, bool), 1))
            left, right, sums = names[a + (a0 << ROW_LEVEL)], names[b + (b0 << ROW_LEVEL)], sums[a, b]
            yield part("pair", left, right, sums)
            yield part("pair", right, left, sums)


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      stripe_cells: int = STRIPE_CELLS) -> DataFrame:
    """Compare the sources of each language by their use of terms.

    A term is a run of letters A to Z, in lower case, and of characters beyond ASCII; a language keeps
    the terms found in ``least_documents`` of its documents.  A group's rate of a term is 1 + floor(10**9 *
    (count + 5) / (N + 5 * V)), with N its occurrences of all V kept terms.  Part ``pair`` ranks, for
    each language and source, the other sources by the sum of differences of rates; part ``term`` ranks up to 50
    terms that the source uses more than its whole language, by the difference.  ``value`` is that
    figure, ``rank`` counts from 1, ties go to the smaller item.

    Null ``text``, ``lang`` and ``source`` count as empty text.  Repeated rows count as documents of their own.
    A language without kept terms has pairs of value 0 and no terms; an empty table gives no rows."""
    words = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    words = words.withColumn("documents", F.sum("docs").over(Window.partitionBy("lang", "term")))
    cells = staged(words.where((F.col("term") == "") | (F.col("documents") >= least_documents)).select(
        "lang", "source", "term", "n"), "source-terms")
    stripes = 1 + cells.count() // stripe_cells
    kept = cells.where("term <> ''").groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    # Every stripe needs each source's total, also of sources that use none of its terms.
    heads = cells.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(kept, "lang", "left").select(
        "lang", "source", F.lit("").alias("term"), "n", F.coalesce("kept", F.lit(0)).alias("kept"))
    wide = heads.withColumn("stripe", F.explode(F.when(F.col("kept") == 0, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.lit(stripes - 1)))))
    rows = cells.where("term <> ''").select("*", F.lit(0).cast("long").alias("kept"), F.pmod(F.xxhash64("term"), F.lit(stripes)).cast(
        "int").alias("stripe"))
    shares = wide.unionByName(rows).groupBy("lang", "stripe").applyInArrow(compare_stripe, PARTS)
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return shares.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(by_value)).where((F.col("part") == "pair") | (F.col("rank") <= LISTED_TERMS))


def document_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Differences between the sources of every language of ``documents``."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))


# The same result, stated for DuckDB over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 30
), langs AS (
    SELECT lang, count(term) AS v, coalesce(sum(n), 0)::HUGEINT AS total FROM (SELECT DISTINCT lang FROM docs)
    LEFT JOIN kept USING (lang) GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), totals AS (
    SELECT lang, source, coalesce(sum(n), 0)::HUGEINT AS total FROM (SELECT DISTINCT lang, source FROM docs)
    LEFT JOIN counts USING (lang, source) GROUP BY ALL
), rates AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n,
        1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (t.total + 5 * v) AS p,
        1 + 1000000000::HUGEINT * (k.n + 5) // (l.total + 5 * v) AS q
    FROM totals t JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM totals a JOIN totals b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN rates x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN rates y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, p - q FROM rates WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
