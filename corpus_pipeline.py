"""From raw documents to token ids: five stages, each written to Parquet before the next.

``STAGES`` lists them in order.  Each takes the session, the rows its predecessor kept and the folder of
input tables; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.llm import language_id, mixing, near_texts, pieces, quality
from profitloom.llm.storage import staged

# Names that the operators add; columns of the documents with such names are set aside meanwhile.
MADE = frozenset(
    "lang_pred score predicted size source_size target taken shards shard n_tokens ids ids_sha256 decoded_sha256".split())


def _aside(docs: DataFrame) -> tuple[DataFrame, list[str], list]:
    """The documents under names that no operator adds; those names; and columns that restore the old ones."""
    names = [f"_own_{c}" if c.lower() in MADE else c for c in docs.columns]
    return docs.toDF(*names), names, [F.col(n).alias(c) for n, c in zip(names, docs.columns)]


# Least mean probability of a text's language.  Texts in a language that the model has learned score 0.9 and
# more for the most part, and those in another one about 0.55 to 0.6.
SURE_LANGUAGE = 0.55


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.  Text that scores below ``SURE_LANGUAGE`` for
    all of them goes, and so does text without a letter, and null or empty text."""
    rows, names, restored = _aside(docs)
    model = language_id.train_language_model(rows)
    return language_id.identify_languages(rows, model, names).where(
        (F.col("lang_pred") != language_id.NO_LANGUAGE) & (F.col("score") >= SURE_LANGUAGE)).select(restored)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score like those labelled good in the ``labels`` table."""
    rows, names, restored = _aside(docs)
    model = quality.train_quality_model(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(rows, model, names).where("predicted = 1").select(restored)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal ones: the one with the smallest doc_id.  Different texts that
    share a doc_id, or have none, are judged each on its own; of rows alike in doc_id and text one stays.
    Null texts and texts without a word are never near-equal to another."""
    gone = staged(
        near_texts.near_text_groups(docs).groupBy(F.col("row_key").alias("_key"))
        .agg(F.first("kept").alias("_kept"), F.count("*").alias("_n")).where("not _kept or _n > 1"), "repeated-documents")
    same = near_texts.row_key() == F.col("_key")
    repeated = docs.join(gone.where("_kept"), same, "left_semi").withColumn("_key", near_texts.row_key())
    return docs.join(gone, same, "left_anti").unionByName(repeated.dropDuplicates(["_key"]).drop("_key"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents as often as the mix of sources takes them, shuffled within output shards."""
    rows, _, restored = _aside(docs)
    return mixing.shuffled_shards(mixing.mix_sources(rows)).select(restored)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document; few words are remembered, as earlier stages hold memory too."""
    model = pieces.tokenizer_file("piece_bpe_32k.model")
    return pieces.encode_pieces(docs, model, ["doc_id"], with_ids=True, cached_words=60_000)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
