"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) over all documents that the one before kept. All but the
last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingpaths.config import checkpointed, shared_dir
from pingpaths.llm.exact_copies import exact_copies
from pingpaths.llm.language import fit_language_model, in_known_language, least_score
from pingpaths.llm.mixing import mixed_sources
from pingpaths.llm.near_copies import near_copies
from pingpaths.llm.packing import packed_sequences
from pingpaths.llm.queries import is_held_out, tokenizer_dir
from pingpaths.llm.rows import kept_rows, sized


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the model knows; those in others, or without text or letters, go.

    A text of fewer than 200 letters stays, as its score says too little.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:  # nothing is labelled, so nothing can be rejected
        return docs
    least = least_score(docs.where(is_held_out()), model)
    return docs.where(in_known_language(F.col("text"), model, least))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return kept_rows(docs, checkpointed(exact_copies(docs).select("doc_id", "kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar texts."""
    return kept_rows(docs, checkpointed(near_copies(docs).select("doc_id", "kept")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    mix = sized(checkpointed(mixed_sources(docs).where("copies <> 1").select("doc_id", "copies").distinct()))
    copies = F.coalesce("copies", F.lit(1))
    return (docs.join(mix, "doc_id", "left").withColumn("copy", F.explode(F.expr("sequence(1, 2)")))
            .where(F.col("copy") <= copies).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_sequences(docs, tokenizer_dir())


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
