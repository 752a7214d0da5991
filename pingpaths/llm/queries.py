"""Ready-made runs of the operators over whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingpaths.llm.bpe import decoded_texts, encoded_texts
from pingpaths.llm.divergence import source_divergence
from pingpaths.llm.exact_copies import exact_copies
from pingpaths.llm.html_text import page_texts
from pingpaths.llm.language import fit_language_model, language_of
from pingpaths.llm.licenses import license_notices
from pingpaths.llm.mixing import mixed_sources
from pingpaths.llm.near_copies import near_copies
from pingpaths.llm.packing import packed_sequences
from pingpaths.llm.vector_search import top_products
from pingpaths.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_dir() -> str:
    """The folder of tokenizer files, as the environment names it."""
    return os.environ["TOKENIZER_DIR"]


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among documents, with a digest of every text."""
    return exact_copies(_table(spark, tables_dir, "documents"), digest_all=True)


def documents_by_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return license_notices(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar texts."""
    return near_copies(_table(spark, tables_dir, "documents"))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_sequences(_table(spark, tables_dir, "documents"), tokenizer_dir())


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def visible_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_texts(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of half as much again takes, at most two epochs of a source."""
    return mixed_sources(_table(spark, tables_dir, "documents"))


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids and the text they decode to, both as digests."""
    tokenizer = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    tokens = decoded_texts(encoded_texts(_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))


def compared_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(_table(spark, tables_dir, "documents"))
