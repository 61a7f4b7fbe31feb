"""A training corpus from raw documents, in five stages.

Each stage works on all that the one before it kept. A stage takes the session, the documents
and the folder of input tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.llm.batches import temporary_tables
from shardframe.llm.language import UNKNOWN, learn_languages, with_language
from shardframe.llm.line_chunks import without_repeated_chunks
from shardframe.llm.mixing import mixed_to_targets, repeated_texts, word_count
from shardframe.llm.packing import packed
from shardframe.llm.queries import SOURCE_WEIGHTS
from shardframe.llm.shingle_join import similar_groups
from shardframe.session import delete_own_path, new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: From this score on, the language of the text counts more than its label.
CLEAR_SCORE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a known language. Missing and clearly wrong labels are replaced; texts without a letter go."""
    model = learn_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = with_language(docs.select(*COLUMNS), model).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.when(F.col("lang").isNull() | (F.col("score") >= CLEAR_SCORE), F.col("lang_pred")).otherwise(F.col("lang"))).select(*COLUMNS)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of five lines or more that an earlier one has.

    A full copy of so many lines keeps its row, with an empty text. Null and empty texts stay.
    """
    return without_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document of smallest id of every group of near duplicates, and all documents without one.

    Documents without an id are told apart by their text, and come after most others.
    """
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), by_text))
    first = similar_groups(named.select(F.col("_id").alias("doc_id"), "text")).filter("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    return named.join(first, "_id", "left_semi").dropDuplicates(["_id", "text"]).select(*COLUMNS)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the source weights ask for, as repeated rows. Texts without a word go."""
    mix = mixed_to_targets(docs, word_count(F.col("text")), F.array("source"), SOURCE_WEIGHTS)
    return repeated_texts(mix, COLUMNS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in sequences of 1024, one row per piece of a document. A null text is an empty one."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate join", one_of_each_group),
    ("source mixing", weighted_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next stage.

    A stage's own tables, and the result of the stage before it, are deleted once its result is
    written, so a run leaves only the last result. An empty table of documents gives none; each
    stage says what it does with null and empty texts.
    """
    docs, before = spark.read.parquet(f"{tables}/documents.parquet"), None
    for name, stage in STAGES:
        folder = new_run_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, tables).write.parquet(f"{folder}/rows")
        docs = spark.read.parquet(f"{folder}/rows")
        if before:
            delete_own_path(spark, f"{before}/rows", before)
        before = folder
    return docs
