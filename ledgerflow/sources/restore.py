"""Restore an archived landing to a folder of CSV files, for a re-run or a backfill."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from shutil import copyfileobj
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.ordered import RunningSum, add_window_measures
from ledgerflow.sources.files import infer_codec, resolve_filesystem
from ledgerflow.sources.landing import Landing
from ledgerflow.storage.folders import Folder, TemporaryFolder

_CHUNK_SCHEMA = "file_path string, place int, piece string"


def restore_folder(archive: Landing, folder: str) -> None:
    """Restore the archived files to `folder` under their original names, which must not exist yet.

    Subfolders are skipped because no job reads them. Lines are sorted and written as evenly sized
    part files, so a large file is spread across tasks; a single task only concatenates the parts,
    compressing them if the file extension requires it. Each file is published atomically.
    """
    spark = archive.files.sparkSession
    path = col("file_path")
    location = Folder(spark, folder).location
    file_names = archive.files.where(
        ~path.contains("/") & ~path.isin("", ".", "..")
    ).select(path)
    # Add a placeholder row with a null line for each file, so that empty files are created too.
    df = union_all(
        [Lookup.of_stored(file_names, "file_path").join(archive.lines), file_names]
    )
    df = df.repartitionByRange("file_path", "line_no").sortWithinPartitions(
        "file_path", "line_no"
    )
    df = df.select("file_path", spark_partition_id().alias("place"), "line")

    with TemporaryFolder(spark, f"{location}/_restoring-{uuid4().hex}") as staging_dir:
        parts_by_file = df.mapInArrow(
            partial(_write_file_parts, staging_dir), _CHUNK_SCHEMA
        ).groupBy("file_path")
        files = parts_by_file.agg(
            sort_array(collect_list(struct("place", "piece"))).piece.alias("pieces")
        )
        assembled = files.mapInArrow(
            partial(_assemble_files, staging_dir), "file_path string"
        )
        assembled.write.format("noop").save(mode="append")


def with_archive_line_numbers(restored: Landing, archive: Landing) -> Landing:
    """Renumber a restored folder's records to match the line numbers in its archive.

    File lines are numbered consecutively from 1, but archived line numbers may have gaps, and one
    archived row may contain several lines. Only the affected files are joined.
    """
    df = archive.lines.select(
        "file_path", "line_no", size(split("line", "\n")).alias("n_lines")
    )
    is_aligned = (
        (F.min("line_no") == 1)
        & (F.max("line_no") == count("*"))
        & (F.max("n_lines") == 1)
    )
    files = df.groupBy("file_path").agg(is_aligned.alias("is_plain"))
    misaligned = Lookup.of(
        files.where(~col("is_plain")).select("file_path"), "file_path"
    )
    if misaligned.rows.isEmpty():
        return restored
    line_map = add_window_measures(
        misaligned.join(df), ["file_path"], ["line_no"], last_line=RunningSum("n_lines")
    )
    first_line = col("last_line") - col("n_lines") + 1
    line_map = line_map.select(
        "file_path", first_line.alias("line_no"), col("line_no").alias("archive_no")
    )
    renumbered = misaligned.join(restored.lines, "semi").join(
        line_map, ["file_path", "line_no"], "left"
    )
    # An unquoted line break starts a record with no matching archive row; give it a negative line number.
    renumbered = renumbered.withColumn(
        "line_no", coalesce("archive_no", -col("line_no"))
    )
    lines = union_all(
        [misaligned.join(restored.lines, "anti"), renumbered.drop("archive_no")]
    )
    return Landing(restored.files, lines)


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, list[str]]]:
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file_path"])
        start = 0
        for name, end in zip(
            file_runs.values.to_pylist(), file_runs.run_ends.to_pylist()
        ):
            yield name, batch["place"][0].as_py(), batch["line"][
                start:end
            ].drop_null().to_pylist()
            start = end


def _write_file_parts(
    workshop: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, staging_dir = resolve_filesystem(workshop)
    for (name, partition_id), chunks in groupby(
        _iter_line_chunks(batches), key=itemgetter(0, 1)
    ):
        path = f"{staging_dir}/{uuid4().hex}"
        with fs.open_output_stream(path) as stream:
            for *_, lines in chunks:
                stream.write("\n".join([*lines, ""]).encode())
        yield pa.record_batch(
            {
                "file_path": [name],
                "place": pa.array([partition_id], pa.int32()),
                "piece": [path],
            }
        )


def _assemble_files(
    workshop: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, staging_dir = resolve_filesystem(workshop)
    for name, part_paths in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        staged_path = part_paths[0]
        final_path = f"{staging_dir.rpartition('/')[0]}/{name}"
        # On a task retry, skip files that an earlier attempt already completed.
        if fs.get_file_info(final_path).is_file:
            continue
        if len(part_paths) > 1 or infer_codec(name):
            staged_path = f"{staging_dir}/{uuid4().hex}"
            with fs.open_output_stream(
                staged_path, compression=infer_codec(name)
            ) as target:
                for part_path in part_paths:
                    with fs.open_input_stream(part_path) as source:
                        copyfileobj(source, target)
        fs.move(staged_path, final_path)
    return iter(())
