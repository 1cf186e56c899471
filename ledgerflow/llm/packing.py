"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each document and records its token offset within its partition. A prefix
sum over the partition totals gives each document a global offset, and the second pass splits the
token stream at sequence boundaries. Neither pass shuffles texts or tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    rpad,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from ledgerflow.llm.arrays import lengths_to_offsets, to_binary
from ledgerflow.llm.texts import map_batches, iter_text_slices
from ledgerflow.llm.tokens import ID_TYPE, BatchEncoder
from ledgerflow.storage.scratch import stage

_SLICE_BYTES = 1 << 21
_BOUNDARY_FIELDS = ("offset", "doc_id", "start", "length", "doc_tokens")


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    Output columns: doc_id; `start` and `length`, which locate the segment within the document's
    `doc_tokens` tokens; `sequence_id` and `offset`, which locate it within a sequence; and `ids`, its
    token ids as little-endian 32-bit integers. Every sequence but the last is full.

    `end_id` is appended to each document, so a null or empty text yields only that id. Every row is
    packed in input order without truncation, even if its id is null or duplicated. Other columns are
    ignored, and empty input returns no rows.

    `tokenizer_path` only needs to exist on the driver.
    """
    spark = docs.sparkSession
    # Stage the tokens so that the partitions and their totals stay stable if an executor is lost.
    tokenized = stage(
        _tokenize_documents(
            docs, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
        )
    )
    totals = (
        tokenized.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": totals["part"],
            "origin": lengths_to_offsets(totals["total"].to_numpy())[:-1],
        }
    )
    with_offsets = tokenized.join(
        broadcast(spark.createDataFrame(partition_offsets)), "part"
    )

    doc_start = col("origin") + col("tokens_before")
    doc_end = doc_start + col("doc_tokens")
    sequence_range = (
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    segments = with_offsets.withColumn(
        "sequence_id", explode(sequence(*sequence_range))
    )

    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    id_bytes = ID_TYPE.itemsize
    return segments.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring(
            "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Merge segments into one row per sequence: sequence_id, n_tokens, `ids` and ordered `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_segments = array_sort(collect_list(struct(*_BOUNDARY_FIELDS, "ids"))).alias(
        "pieces"
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments
    )
    ids = aggregate("pieces", lit(b""), lambda acc, segment: concat(acc, segment.ids))
    padded_ids = rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_definition: str, end_id: int
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = BatchEncoder(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        total_tokens = 0
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "tokens_before": total_tokens + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary(ids, offsets),
                }
            )
            total_tokens += len(ids)

    schema = "doc_id bigint, part bigint, tokens_before bigint, doc_tokens bigint, ids binary"
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_batches(texts, tokenize, schema)
