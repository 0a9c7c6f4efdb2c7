"""Collect row counts during another action, keeping them exact when tasks are retried."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Count the ``rows`` matching each named condition. Use ``self.rows`` in exactly one action.

    Spark sums observed metrics over all successful task attempts, so a shuffle map task that is
    rerun after executor loss is counted twice. To detect this, each task also reports its partition
    ID. The rows are recounted in a separate job if an ID is reported more than once.
    """

    def __init__(self, rows: DataFrame, **conditions: Column) -> None:
        self._source, self._seen = rows, Observation()
        self._counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        partition_id = F.spark_partition_id().cast("long")
        is_first_row = F.monotonically_increasing_id() == F.shiftleft(partition_id, 33)
        retry_count = F.expr("count(_task) - size(collect_set(_task)) AS _repeats")
        tagged_df = rows.withColumn("_task", F.when(is_first_row, partition_id))
        self.rows = tagged_df.observe(self._seen, retry_count, *self._counts).drop(
            "_task"
        )

    def counts(self) -> dict[str, int]:
        """Block until the action completes and return the counts.

        Also recounts if the metrics are missing, as Spark drops them when a stage outputs no rows.
        """
        metrics = self._seen.get if self._seen._jo.getRow().length() else {}
        if metrics.pop("_repeats", None) == 0:
            return metrics
        return self._source.agg(*self._counts).first().asDict()
