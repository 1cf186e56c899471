"""Corpus queries over the tables in a data directory, each called as `query(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    equal_null,
    lit,
    sha2,
    size,
)

from ledgerflow.llm.decontamination import find_contamination
from ledgerflow.llm.kneser_ney import train_kneser_ney
from ledgerflow.llm.language_id import extract_language_signals, train_language_model
from ledgerflow.llm.near_duplicates import find_near_duplicates
from ledgerflow.llm.neighbours import find_nearest_neighbours
from ledgerflow.llm.packing import pack_sequences
from ledgerflow.llm.quality import score_quality
from ledgerflow.llm.sharding import stored_size, write_shards
from ledgerflow.llm.toxicity import train_toxicity
from ledgerflow.storage.folders import Folder
from ledgerflow.storage.scratch import create_scratch_folder

TOXIC_FROM = 0.7
SHARDS = 40
NEIGHBOURS = 20
QUERY_SPACING = 20
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
_ROW_GROUP_BYTES = range(1 << 21, 1 << 28)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single file of about one row group so it is not processed by one task."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    source = Folder(spark, path)
    if source.is_file() and source.size() in _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    scores = train_toxicity(docs, labels.where(~held_out)).score(docs)
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_restored"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a model trained on the documents."""
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    predictions = train_language_model(docs).identify(extract_language_signals(pages))
    return predictions.drop("text_hash").withColumnRenamed("doc_id", "page_id")


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_kneser_ney(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def write_balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 40 shards of nearly equal byte size and return a manifest of the written rows."""
    path = f"{output_dir or create_scratch_folder(spark, 'shards').location}/shards"
    return write_shards(
        read_corpus_table(spark, data_dir, "documents"), path, SHARDS
    ).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its content, its metadata and both."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).drop("text_hash")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_sequences` with the byte-level tokenizer in `tokenizer_dir` or $TOKENIZER_DIR; add checksums."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunks = pack_sequences(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id's CRC32, which is reproducible across engines. Null ids are in no fold."""
    return equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % of, lit(fold)
    )
