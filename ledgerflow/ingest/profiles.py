"""Profile the feed files: rule match rates, header layouts and date formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    day,
    explode,
    get,
    isnull,
    lit,
    month,
    pmod,
    row_number,
    sequence,
    substr,
    when,
    xxhash64,
)

from ledgerflow.functions.csv_fields import nullify_markers, count_fields
from ledgerflow.functions.dates import (
    AMBIGUOUS_FORMAT_INDICES,
    form_number,
    parse_date,
    to_utc_date,
)
from ledgerflow.ingest.inference import explode_column_roles
from ledgerflow.ingest.intake import (
    LandingScan,
    data_lines,
    build_file_report,
    has_extra_fields,
    measure_files,
)
from ledgerflow.ingest.rules import (
    lookup_by_feed,
    get_rule_by_letter,
    rule_shape,
    get_feed_rules,
)
from ledgerflow.ingest.standardize import role_index
from ledgerflow.operators.joins import Lookup
from ledgerflow.schema import STANDARD_COLUMNS
from ledgerflow.session import get_shuffle_partitions
from ledgerflow.sources.landing import Landing

_SAMPLE_HASH_RANGE = 2**62


def profile_columns(scan: LandingScan) -> DataFrame:
    """Count the matching rows for each file, column and rule that applies to the file's feed."""
    return _compute_match_rates(scan.row_shapes().where(col("n_rows") > 0))


def profile_sampled_columns(
    landing: Landing, sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """Estimate `profile_columns` from a uniform random sample of `sample_size` rows per file.

    Lines are hashed by file path and line number, and the lowest hashes are sampled. Lines whose
    hash is far too high for the file's row count are filtered out before splitting, and the rules
    are evaluated only on sampled rows.
    """
    lines = data_lines(landing, measure_files(landing)).drop("fields")
    lines = lines.withColumn(
        "lot", pmod(xxhash64("file_path", "line_no", lit(seed)), _SAMPLE_HASH_RANGE)
    )
    # The probability that fewer than `sample_size` rows pass this pre-filter is below 1e-20.
    is_candidate = (
        col("lot") / _SAMPLE_HASH_RANGE * col("n_rows") <= 2 * sample_size + 100
    )
    candidates = lines.where(is_candidate & (count_fields(col("line")) <= col("width")))

    sample_rank = row_number().over(
        Window.partitionBy("file_path").orderBy("lot", "line_no")
    )
    candidates = candidates.repartition(
        get_shuffle_partitions(candidates.sparkSession), "file_path"
    )
    sampled = candidates.withColumn("place", sample_rank).where(
        col("place") <= sample_size
    )
    sampled = sampled.withColumn("shape", rule_shape(col("line"), col("feed")))
    shape_counts = sampled.groupBy("file_path", "feed", "shape", "width").agg(
        count("*").alias("n_rows")
    )
    return (
        _compute_match_rates(shape_counts)
        .withColumnRenamed("n_rows", "n_sampled")
        .drop("n_matches")
    )


def detect_schema_drift(scan: LandingScan, layouts: Lookup) -> DataFrame:
    """Return the first and last seen dates and distinct column mapping count per feed and header."""
    files = layouts.rows.join(
        build_file_report(scan).select("file_path", "n_rows"), "file_path"
    )
    files = files.join(
        scan.landing.files.select("file_path", "arrived_at"), "file_path"
    )
    return files.groupBy("feed", array_join("headers", "|").alias("layout")).agg(
        count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        to_utc_date(F.min("arrived_at")).alias("first_seen"),
        to_utc_date(F.max("arrived_at")).alias("last_seen"),
        count_distinct("roles").alias("n_mappings"),
        count_if(role_index("client_id") < 0).alias("n_without_client"),
    )


def build_file_scorecard(scan: LandingScan, layouts: Lookup) -> DataFrame:
    """Return each feed file's accepted and rejected line counts and its missing standard columns.

    This exposes silent failures: a file without a `total` header loads without error but
    contributes nothing to any report.
    """
    drop_counts = (
        explode_column_roles(layouts)
        .groupBy("file_path")
        .agg(F.sum("n_dropped").alias("n_screened_out"))
    )
    missing = array_except(lookup_by_feed(col("feed"), STANDARD_COLUMNS), "roles")
    missing_by_file = layouts.rows.select(
        "file_path", array_join(missing, ", ").alias("missing_columns")
    )
    files = (
        build_file_report(scan)
        .join(drop_counts.join(missing_by_file, "file_path"), "file_path", "left")
        .fillna(0)
    )
    return files.select(
        "file_path",
        "feed",
        "file_state",
        (col("n_rows") - col("n_screened_out")).alias("n_kept"),
        "n_too_long",
        "n_screened_out",
        "missing_columns",
    )


def profile_date_formats(landing: Landing, layouts: Lookup) -> DataFrame:
    """Count each file's date values by format, and how many have an ambiguous day and month.

    Unparseable values get `form_no` -1. Rows rejected by an id or name filter are also counted.
    """
    files = layouts.select(
        "width", "header_line_no", role_index("start_date").alias("index")
    )
    lines = data_lines(landing, files).where(~has_extra_fields())
    raw_dates = lines.select(
        "file_path", nullify_markers(get("fields", "index")).alias("text")
    ).dropna()
    dates = raw_dates.withColumn("day", parse_date("text"))
    dates = dates.withColumn(
        "form_no", when(isnull("day"), -1).otherwise(form_number("text"))
    )
    can_swap_day_month = (day("day") <= 12) & (day("day") != month("day"))
    return dates.groupBy("file_path", "form_no").agg(
        count("*").alias("n_values"),
        count_if(
            col("form_no").isin(*AMBIGUOUS_FORMAT_INDICES) & can_swap_day_month
        ).alias("n_ambiguous"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def _compute_match_rates(shape_counts: DataFrame) -> DataFrame:
    cells = shape_counts.withColumn("column_no", explode(sequence(lit(1), "width")))
    cells = cells.withColumn(
        "passed", get_rule_by_letter(substr("shape", "column_no", lit(1)))["name"]
    )
    rule_checks = cells.withColumn("rule_name", explode(get_feed_rules(col("feed"))))
    n_matches = when(col("passed") == col("rule_name"), col("n_rows")).otherwise(0)
    counts = rule_checks.groupBy("file_path", "column_no", "rule_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(n_matches).alias("n_matches")
    )
    return counts.withColumn("share", col("n_matches") / col("n_rows"))
