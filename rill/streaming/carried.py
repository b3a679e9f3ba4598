"""What a ``foreachBatch`` job hands from one batch to the next, as small tables.

A batch writes its output and its carried rows under a new ``attempt`` and counts
from the moment its summary row is there.  A batch that is run again after a
failure so neither loses nor repeats anything, and no file is ever replaced.

Once a batch counts, what the batch before it carried is removed if this run
wrote it, so the number of folders doesn't grow with the number of batches.  A
stopped run leaves those of its last batch, from which the next run goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rill.streaming.runner import committed, exists, remove

COUNTED = "batch long, attempt string"


class Carried:
    """The carried ``rows`` and the one-row ``summary`` (both DDL schemas) of the batches of one job."""

    def __init__(self, folder: str, rows: str, summary: str):
        self.folder, self.rows, self.summary = folder, rows, f"attempt string, {summary}"
        self.made: list[str] = []

    def _summary(self, spark: SparkSession, batch_id: int) -> Row:
        # A write that was cut short and repeated may have left two rows; the first one counts everywhere.
        return spark.read.schema(self.summary).parquet(f"{self.folder}/summary-{batch_id}").orderBy("attempt").first()

    def _count(self, spark: SparkSession, batch_id: int) -> None:
        row = (batch_id, self._summary(spark, batch_id).attempt)
        spark.createDataFrame([row], COUNTED).coalesce(1).write.mode("append").parquet(f"{self.folder}/counted")

    def done(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the batch was finished by an earlier run, which may have ended before it was listed."""
        if not committed(spark, f"{self.folder}/summary-{batch_id}"):
            return False
        self._count(spark, batch_id)
        return True

    def before(self, spark: SparkSession, batch_id: int) -> tuple[Row | None, DataFrame | None]:
        """Summary and carried rows of the batch before; the first batch has none."""
        if not batch_id:
            return None, None
        row = self._summary(spark, batch_id - 1)
        return row, spark.read.schema(self.rows).parquet(f"{self.folder}/rows-{batch_id - 1}-{row.attempt}")

    def finish(self, batch_id: int, attempt: str, rows: DataFrame, *summary) -> None:
        """Carry ``rows`` on and let the batch count."""
        spark, kept, summed = rows.sparkSession, f"{self.folder}/rows-{batch_id}-{attempt}", f"{self.folder}/summary-{batch_id}"
        own = [kept] if exists(spark, summed) else [kept, summed]
        rows.write.parquet(kept)
        spark.createDataFrame([(attempt, *summary)], self.summary).coalesce(1).write.mode("append").parquet(summed)
        self._count(spark, batch_id)
        for path in self.made:
            remove(spark, path)
        self.made = own


def counted(spark: SparkSession, folder: str, output: DataFrame) -> DataFrame:
    """The rows of ``output`` (with ``batch`` and ``attempt``) whose attempt counts."""
    attempts = spark.read.schema(COUNTED).parquet(f"{folder}/counted").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return output.join(attempts, ["batch", "attempt"], "left_semi")
