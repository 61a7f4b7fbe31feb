"""The corpus operators over their whole tables, with production parameters.

Each job takes the session and the folder of ``<table>.parquet`` inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.llm.batches import stored
from shardframe.llm.centroids import clustered, usable_vectors
from shardframe.llm.disclosure import PATTERNS, count_of, listed, sanitised
from shardframe.llm.exact_copies import with_copies, with_single_blanks
from shardframe.llm.fingerprints import lexicon, stability
from shardframe.llm.language import learn_languages, with_language
from shardframe.llm.line_chunks import without_repeated_chunks
from shardframe.llm.mixing import mixed_to_targets, word_count
from shardframe.llm.packing import packed
from shardframe.llm.pivot_search import exact_top_k, whole_vectors
from shardframe.llm.repeated_spans import without_repeats
from shardframe.llm.sharding import sharded
from shardframe.llm.shingle_join import similar_groups

#: Sources in code-point order weigh 5, 2, 1, 5, 2, 1, ...
SOURCE_WEIGHTS = (5, 2, 1)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest vectors, by inner product in steps of 1/1024, of every 100th vector."""
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), "vec_id", "embedding", 1024)
    best = exact_top_k(vectors, vectors.filter("id % 100 = 0"))
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards by their id, with size and checksum of each for later audits."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, tables).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharded(sized, "doc_id", 24).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens; token ids are given as a checksum."""
    pieces = packed(_documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_groups(_documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a training mix takes of each document to meet its source's weight."""
    counted = _documents(spark, tables).select("doc_id", word_count(F.col("text")).alias("words"), "source")
    documents = stored(counted, "word-counts")
    mix = mixed_to_targets(documents, F.col("words"), F.array("source"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _documents(spark, tables)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.filter(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def unrepeated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 50-word sequences of earlier documents."""
    left = without_repeats(_documents(spark, tables))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text without multi-line chunks that an earlier document has."""
    return without_repeated_chunks(_documents(spark, tables)).select("doc_id", "removed", "text")


def fingerprint_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    documents = _documents(spark, tables)
    return stability(documents, lexicon(documents))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents, and the terms that give it away, as character spans."""
    found = sanitised(_documents(spark, tables).select("doc_id", "text"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of an earlier one, and the checksum of every text."""
    checksum = F.sha2(with_single_blanks(F.col("text")), 256)
    marked = with_copies(_documents(spark, tables).select("doc_id", "text", checksum.alias("text_sha256")))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every vector of 64 components, in steps of 1/64, with its distance and inertia."""
    vectors = usable_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), "vec_id", "embedding", 64, 64)
    assigned, centroids = clustered(vectors)
    digests = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, components string").withColumn("centroid_sha256", F.sha2("components", 256))
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    known = F.broadcast(sums.join(named, "cluster"))
    return assigned.join(known, "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
