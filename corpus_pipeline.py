"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that receives the previous stage's full output;
`sf_dir` is the data directory containing `documents`, `labels` and `benchmark`. Every stage except the
last only filters rows and preserves the schema. Texts are never truncated, and empty input gives empty
output. Filtering is keyed on id and text together, so rows with null or duplicate ids are evaluated
independently. A null in any other column is treated as missing information.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import build_session
from ledgerflow.llm.decontamination import drop_contaminated
from ledgerflow.llm.language_id import drop_unidentified
from ledgerflow.llm.near_duplicates import drop_near_duplicates
from ledgerflow.llm.quality import drop_low_quality
from ledgerflow.llm.queries import pack_documents, read_corpus_table
from ledgerflow.storage.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match any language found in `lang`."""
    return drop_unidentified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that the co-trained classifiers label as low quality."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk with its token ids."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, staging each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
