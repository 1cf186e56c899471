"""List a folder's files and read their lines into DataFrames, both on the executors.

Spark's text source is unsuitable for externally supplied files. It skips names that start with
"_" or ".", fails on names with a colon, lists every subfolder, and handles a truncated compressed
file only by failing the job or silently keeping partial data.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from io import BufferedReader, RawIOBase
from math import ceil
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, substring_index, when

from ledgerflow.storage.folders import Folder

LISTING_SCHEMA = "file_path string, n_bytes bigint, arrived_at timestamp"
RANGE_SETTING = "spark.ledgerflow.rangeBytes"
# Compression codec by file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "lz4": "lz4"}

_DEFAULT_RANGE_BYTES = 16 * 1024 * 1024
_RANGES_PER_TASK = 8
_FILE_OPEN_COST_BYTES = 64 * 1024
_BLOCK_BYTES = 4 * 1024 * 1024
_PEEK_BYTES = 64 * 1024
_LINES_SCHEMA = "file_path string, start bigint, line_in_range bigint, line binary, read_error string"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every file directly in the folder, regardless of name or size, as `LISTING_SCHEMA` rows."""
    location = Folder(spark, folder).location
    return spark.range(0, 1, numPartitions=1).mapInArrow(
        partial(_iter_listing_batches, location), LISTING_SCHEMA
    )


def read_ranges(listing: DataFrame, folder: str) -> DataFrame:
    """Read the listed files' lines, numbered from 1 within each byte range.

    `listing` must be a materialized DataFrame with `LISTING_SCHEMA`. Uncompressed files are split
    into ranges of `spark.ledgerflow.rangeBytes`; `start` is a range's byte offset. Lines are split
    on LF and keep any preceding CR, unless the file uses CR-only line endings. A compressed file
    that cannot be fully decompressed yields a single row with a `read_error`. A storage error fails
    the task so that Spark retries it.
    """
    spark = listing.sparkSession
    range_bytes = int(spark.conf.get(RANGE_SETTING, str(_DEFAULT_RANGE_BYTES)))
    cost_bytes = (
        listing.agg(F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES)).collect()[0][0] or 0
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(cost_bytes / (range_bytes * _RANGES_PER_TASK)),
    )

    is_compressed = substring_index("file_path", ".", -1).isin(*CODECS)
    last_byte = when(is_compressed, 0).otherwise(col("n_bytes") - 1)
    offsets = explode(sequence(lit(0), last_byte, lit(range_bytes))).alias("start")
    ranges = (
        listing.where(col("n_bytes") > 0)
        .select("file_path", offsets)
        .repartition(n_tasks)
    )
    lines = ranges.mapInArrow(
        partial(_read, Folder(spark, folder).location, range_bytes), _LINES_SCHEMA
    )
    return lines.withColumn("line", col("line").cast("string"))


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Spark location."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def infer_codec(file_name: str) -> str | None:
    return CODECS.get(file_name.rpartition(".")[2])


def _iter_listing_batches(
    location: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(location)
    entries = [
        entry for entry in fs.get_file_info(FileSelector(folder)) if entry.is_file
    ]
    yield pa.record_batch(
        {
            "file_path": pa.array([entry.base_name for entry in entries], pa.string()),
            "n_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            "arrived_at": pa.array(
                [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
            ),
        }
    )


def _read(
    location: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(location)
    for file_name, start in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        path = f"{folder}/{file_name}"
        codec = infer_codec(file_name)
        if codec and not can_decompress(fs, path, codec):
            yield _build_lines_batch(
                file_name, start, 0, [None], f"damaged {codec} data"
            )
            continue
        n_read = 0
        blocks = (
            _read_whole_file(fs, path, codec)
            if codec
            else [lines_in_range(fs, path, start, size)]
        )
        for lines in blocks:
            if lines and start == n_read == 0:
                lines[0] = lines[0].removeprefix(BOM_UTF8)
            yield _build_lines_batch(file_name, start, n_read, lines)
            n_read += len(lines)


def _build_lines_batch(
    name: str, start: int, n_read: int, lines: list, error: str | None = None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file_path": pa.repeat(name, len(lines)),
            "start": pa.repeat(start, len(lines)),
            "line_in_range": pa.array(
                range(n_read + 1, n_read + len(lines) + 1), pa.int64()
            ),
            "line": pa.array(lines, pa.binary()),
            "read_error": pa.repeat(pa.scalar(error, pa.string()), len(lines)),
        }
    )


def _detect_line_terminator(sample: bytes) -> bytes:
    return b"\r" if b"\n" not in sample and b"\r" in sample[:-1] else b"\n"


def lines_in_range(system: FileSystem, path: str, start: int, size: int) -> list[bytes]:
    """Return the lines that start in the byte range. The last line may extend past its end."""
    with system.open_input_file(path) as file:
        line_sep = _detect_line_terminator(file.read(_PEEK_BYTES))
        file.seek(max(start - 1, 0))
        blocks = [file.read(min(start + size, file.size()) - file.tell())]
        if start:
            blocks[0] = blocks[0].partition(line_sep)[2]
        while blocks[-1] and not blocks[-1].endswith(line_sep):
            blocks.append(b"".join(file.read(_PEEK_BYTES).partition(line_sep)[:2]))
    return b"".join(blocks).removesuffix(line_sep).split(line_sep) if blocks[0] else []


def _read_whole_file(
    system: FileSystem, path: str, codec: str
) -> Iterator[list[bytes]]:
    with system.open_input_stream(path, compression=codec) as stream:
        line_sep, partial_line = None, b""
        while block := stream.read(_BLOCK_BYTES):
            line_sep = line_sep or _detect_line_terminator(block[:_PEEK_BYTES])
            *lines, partial_line = (partial_line + block).split(line_sep)
            yield lines
    yield [partial_line] if partial_line else []


class _StorageError(Exception):
    """A storage read failure, distinct from the `OSError` that a codec raises for corrupt input."""


class _StorageReader(RawIOBase):
    def __init__(self, stream: pa.NativeFile):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._stream.readinto(buffer)
        except OSError as error:
            raise _StorageError(error) from error


def can_decompress(system: FileSystem, path: str, codec: str) -> bool:
    """Return whether the entire file can be decompressed with `codec`."""
    with system.open_input_stream(path, compression=None) as raw_stream:
        stream = pa.CompressedInputStream(
            BufferedReader(_StorageReader(raw_stream)), codec
        )
        try:
            while stream.read(_BLOCK_BYTES):
                pass
        except OSError:
            return False
    return True
