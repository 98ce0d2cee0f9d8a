"""Write streams into batch stores."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from subtally.sources.batch_store import BatchStore, Update


def build_store_writer(
    stream: DataFrame,
    store: BatchStore,
    process_batch: Callable[[Update, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch of ``stream`` to ``store`` exactly once.

    After a restart, Spark replays the last unfinished micro-batch with the same batch ID, and the store skips it
    if it was committed. The checkpoint is kept inside the store because batch IDs are specific to a checkpoint.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.apply(batch_id, lambda update: process_batch(update, batch_df))

    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{store.root}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
