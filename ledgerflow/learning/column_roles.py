"""Learn column roles from manual labels, including the amounts and tiers that no inference rule covers.

Features describe a column's values and how they compare with the other columns in the same file: the
total is the largest amount in its row, and the invoice date is the earliest date. Headers and file
names are not used as features, since the model must handle unseen ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    log1p,
    rank,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from ledgerflow.functions.dates import parse_date
from ledgerflow.functions.money import NUMBER_PATTERN
from ledgerflow.functions.text import matches, strip
from ledgerflow.ingest.intake import LandingScan, explode_cells
from ledgerflow.ingest.rules import INFERENCE_RULES
from ledgerflow.learning.scored import ModelResult
from ledgerflow.operators.ordered import position, add_window_measures
from ledgerflow.storage.scratch import checkpoint

_COLUMN_KEY = ["file_path", "column_no"]
# Cell types in match order. Each rule's patterns are applied here regardless of feed.
_CELL_TYPE_PATTERNS = {
    "number": NUMBER_PATTERN,
    **{
        rule.name: "|".join(sorted(set(rule.patterns.values())))
        for rule in INFERENCE_RULES
    },
    "word": "[A-Za-z]+",
}


def learn_column_roles(
    scan: LandingScan, labels_df: DataFrame, hold_out_every: int = 4
) -> ModelResult:
    """Predict a label for every column of every file with rows. The scan may use `plain_shape`.

    Every `hold_out_every`-th file in name order is held out of training and used to measure accuracy.
    """
    features_df = checkpoint(_build_column_features(explode_cells(scan.rows())))
    files_df = add_window_measures(
        features_df.select("file_path").distinct(),
        [],
        ["file_path"],
        file_no=position(),
    )
    files_df = files_df.select(
        "file_path", (col("file_no") % hold_out_every == 0).alias("held_out")
    )
    features_df = checkpoint(features_df.join(files_df, "file_path"))

    label_counts_df = (
        labels_df.where(isnotnull("label")).groupBy(*_COLUMN_KEY, "label").count()
    )
    train_df = checkpoint(
        features_df.where(~col("held_out")).join(label_counts_df, _COLUMN_KEY)
    )
    predictions_df = checkpoint(
        _fit_predict(train_df, features_df).select(
            *_COLUMN_KEY, "held_out", "predicted_label"
        )
    )

    n_correct = when(col("label") == col("predicted_label"), col("count")).otherwise(0)
    test_df = predictions_df.where("held_out").join(label_counts_df, _COLUMN_KEY)
    return ModelResult(
        predictions_df,
        {
            "held_out_accuracy": test_df.agg(F.sum(n_correct) / F.sum("count")).first()[
                0
            ]
        },
    )


def _fit_predict(train_df: DataFrame, features_df: DataFrame) -> DataFrame:
    if train_df.isEmpty():
        return features_df.withColumn("predicted_label", lit(None).cast("string"))
    stages = [
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        # Disable bootstrapping so the forest does not depend on how the training data is partitioned.
        RandomForestClassifier(
            labelCol="class",
            weightCol="count",
            numTrees=40,
            maxDepth=12,
            bootstrap=False,
            seed=0,
        ),
    ]
    indexer, forest = Pipeline(stages=stages).fit(train_df).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer.labels
    )
    return label_decoder.transform(forest.transform(features_df))


def _build_column_features(cells_df: DataFrame) -> DataFrame:
    """Build one `features` vector per file and column."""
    cell_type = coalesce(
        *(
            when(matches("cell", pattern), name)
            for name, pattern in _CELL_TYPE_PATTERNS.items()
        )
    )
    cells_df = cells_df.withColumn("kind", cell_type)
    amount = when(col("kind") == "number", strip("cell").try_cast("double"))
    epoch_day = when(col("kind") == "start_date", unix_date(parse_date("cell")))
    stats_df = cells_df.groupBy(*_COLUMN_KEY).agg(
        *(_share(col("kind") == name).alias(name) for name in _CELL_TYPE_PATTERNS),
        (count("cell") / count("*")).alias("filled"),
        avg(length("cell")).alias("length"),
        # Count the occupied hash buckets (out of 64) to distinguish low from high cardinality.
        bit_count(bit_or(expr("shiftleft(1L, hash(cell))"))).alias("variety"),
        avg(when(F.abs(amount) < 1e18, log1p(F.abs(amount)))).alias("size"),
        avg(epoch_day).alias("day"),
    )
    dominant_type = greatest(
        *(
            struct(col(k).alias("share"), lit(k).alias("kind"))
            for k in _CELL_TYPE_PATTERNS
        )
    )
    stats_df = stats_df.withColumn("main_kind", dominant_type.kind)

    file_window = Window.partitionBy("file_path")
    type_window = Window.partitionBy("file_path", "main_kind")
    features = [
        *(
            col(name)
            for name in (*_CELL_TYPE_PATTERNS, "filled", "length", "variety", "size")
        ),
        F.max("invoice_id").over(file_window),
        count("*").over(type_window),
        rank().over(type_window.orderBy("column_no")),
        rank().over(type_window.orderBy(desc("size"))),
        F.max("size").over(type_window) - col("size"),
        F.max("variety").over(type_window) - col("variety"),
        col("day") - F.min("day").over(type_window),
    ]
    vector = array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )
    return stats_df.select(*_COLUMN_KEY, vector.alias("features"))


def _share(condition: Column) -> Column:
    """Return the fraction of a column's non-null cells that meet the condition."""
    return count_if(condition) / greatest(count("cell"), lit(1))
