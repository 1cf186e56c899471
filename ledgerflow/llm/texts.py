"""Executor-side text processing: size-bounded batches of whole texts and byte-level word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64
from pyspark.sql.types import StructType

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    extend_hash,
    from_binary,
    concat_ranges,
    row_sums,
    find_run_offsets,
    to_binary,
)

SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def make_byte_class_table(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


# Byte classes that define word characters. Every byte of a non-ASCII character counts as a letter.
NON_SPACE = make_byte_class_table(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = make_byte_class_table(
    byte for byte in range(256) if byte >= 0x80 or chr(byte).isalnum()
)
LETTERS = make_byte_class_table(
    byte for byte in range(256) if byte >= 0x80 or chr(byte).isalpha()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A text column split into words, with A-Z lowercased. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`. `bounds` holds each text's offset into the words, and
    `text_bounds` holds its offset into `data`.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_SPACE):
        raw, self.text_bounds = from_binary(texts)
        lowered = raw.tobytes().lower()
        self.data = np.frombuffer(lowered, np.uint8)
        self._inside = np.frombuffer(lowered.translate(alphabet), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def spellings(self) -> pa.Array:
        return to_binary(self.data[self._inside], lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return extend_hash(
            remaining.view(np.uint64),
            blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    tail = hash_blocks(
        np.repeat(starts[long_spans], n_extra) + offsets,
        np.repeat(lengths[long_spans], n_extra) - offsets,
    )
    hashes[long_spans] += row_sums(tail, lengths_to_offsets(n_extra), np.uint64)
    return hashes


def text_hash() -> Column:
    """Hash `text`. Combined with `doc_id`, this distinguishes rows even when ids are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `size` bytes of `text` each. A longer text is never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths)
        split_points = find_run_offsets(
            offsets[:-1] * max(round(offsets[-1] / size), 1) // (offsets[-1] + 1)
        )
        for start, end in zip(split_points[:-1], split_points[1:]):
            yield batch.slice(start, end - start)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow` to large rows while keeping memory use outside the JVM heap low."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace `text` with the columns in `added_schema`, computed by applying `func` to each slice of texts."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(added_schema)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, size):
            columns = [
                *(batch[field.name] for field in passthrough_fields),
                *func(batch["text"]),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(df, process_partition, schema)


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying `predicate` to each slice of texts. Only `text` is sent from the JVM to Python."""
    _limit_arrow_batch_size(df.sparkSession)

    @arrow_udf("boolean")
    def should_keep(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(batch["text"])
            for batch in iter_text_slices([pa.record_batch({"text": texts})])
        ]
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate([np.empty(0, bool), *masks]))

    return df.where(should_keep("text"))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small byte limit on Arrow batches for the rest of the session, unless one is already configured.

    Both the JVM and the Python worker hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
