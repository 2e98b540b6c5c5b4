"""Run a streaming query that applies its micro-batches to a versioned table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.sources.storage import join_path, empty_table, new_scratch_path
from tillsight.sources.versioned import VersionedTable

# Called with a batch, its load ID and the output directory. Must commit the job's table last.
BatchHandler = Callable[[DataFrame, str, str], None]


def run_stream(
    table_name: str,
    stream_df: DataFrame,
    apply_batch: BatchHandler,
    output_dir: str | None = None,
    interval: str | None = None,
    output_mode: str = "append",
    after: Callable[[str], None] | None = None,
) -> DataFrame:
    """Apply each new micro-batch to the target table and return the table's contents.

    Runs until all available data is processed or, with an ``interval``, until stopped. An
    interrupted batch is replayed with the same rows and batch ID. It is skipped if already
    committed, so every row is applied exactly once. The checkpoint is stored in the table's
    directory because its batch IDs are only meaningful for that table.

    The ``after`` callback receives the output directory after each commit. It also runs at startup
    if earlier batches exist, since its effects may be lost with the session or in an interruption.
    """
    spark = stream_df.sparkSession
    output_dir = output_dir or new_scratch_path(spark, table_name)
    table = VersionedTable(spark, join_path(output_dir, table_name))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if not table.has(load_id):
            apply_batch(batch, load_id, output_dir)
        elif output_mode != "append":
            # Force evaluation: Spark only saves aggregation state when the batch is computed.
            batch.write.format("noop").mode("overwrite").save()
        run_post_commit_hook()

    def run_post_commit_hook() -> None:
        if after and table.version():
            after(output_dir)

    run_post_commit_hook()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", join_path(output_dir, table_name, "checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.version():
        apply_batch(empty_table(spark, stream_df.schema), "nothing-arrived", output_dir)
        run_post_commit_hook()
    return table.read()
