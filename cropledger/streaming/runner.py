"""Helpers for exactly-once stream processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.session import STREAM_DEFAULTS, apply_defaults
from cropledger.sources.scratch import scratch_scope
from cropledger.sources.store import Store
from cropledger.sources.tables import create_small_table


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the first micro-batch that contains the key.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle. Each
    micro-batch has a distinct timestamp, so a key is new if all its rows have the same timestamp.
    """
    value_columns = [
        F.any_value(name).alias(name) for name in stream_df.columns if name not in keys
    ]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        is_new.alias("_is_new"), *value_columns
    )
    return aggregated_df.filter("_is_new").select(*stream_df.columns)


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> None:
    """Run the stream, passing each micro-batch's new or updated rows to ``write_batch``.

    Writes are committed together with the batch ID, so a batch that Spark replays after a failure
    is not written twice. The query stops once all available data is processed, unless ``every``
    sets a trigger interval such as '1 minute'.
    """
    last_batch_key = f"{name}_last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            # A replayed batch must still be evaluated, or the state store would not advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.commit():
            write_batch(batch_df)
            store.note(last_batch_key, batch_id)

    apply_defaults(stream_df.sparkSession, STREAM_DEFAULTS)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", f"{store.folder}/_checkpoints/{name}")
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_key not in store.notes:
        with store.commit():
            write_batch(create_small_table(store.spark, [], stream_df.schema))
            store.note(last_batch_key, -1)
