"""Container for a model's predictions and evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerflow.storage.csv_tables import write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Predictions and their metrics. A metric is None if there was no data to evaluate it on."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def report(self, path: str) -> DataFrame:
        """Log the metrics, write them to `path` as a single-row CSV table, and return the predictions."""
        log.info("%s: %s", path, self.metrics)
        metric_columns = (
            lit(value).cast("double").alias(name)
            for name, value in self.metrics.items()
        )
        write_csv(
            self.rows.sparkSession.range(1, numPartitions=1).select(*metric_columns),
            path,
        )
        return self.rows
