"""Running totals and the incremental clean table as checkpointed streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillguard.operators.cleaning import clean_transactions
from tillguard.operators.feed import running_totals_of
from tillguard.streaming.sources import read_files_stream

TOTALS_INPUT = "transaction_id string, product_category string, payment_method string, country string, " \
               "amount decimal(10,2), is_fraud boolean"


def run_running_totals(spark: SparkSession, scored_path: str, out_path: str, checkpoint: str,
                       trigger_once: bool = True):
    """Unwindowed totals over a stream of rule-scored transactions, in complete
    mode; each micro-batch replaces the totals table with the full result."""
    stream = read_files_stream(spark, scored_path, TOTALS_INPUT)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    w = (running_totals_of(stream).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(replace))
    q = w.trigger(availableNow=True).start() if trigger_once else w.start()
    if trigger_once:
        q.awaitTermination()
    return q


def run_incremental_clean(spark: SparkSession, landing_path: str, schema, out_path: str,
                          checkpoint: str, max_files: int | None = None):
    """Clean every lake file not processed by an earlier run and append it to
    the clean table; the checkpoint records which files were processed, so a
    rerun (or a restart after a stop) adds each event exactly once."""
    stream = read_files_stream(spark, landing_path, schema, max_files)
    q = (clean_transactions(stream).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))
    q.awaitTermination()
    return q
