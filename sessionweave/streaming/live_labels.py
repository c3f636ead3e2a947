"""Session labels for a live feed: every event gets its id in the micro-batch that brings it.

The feed comes in time order, and events of one time come together. All that the session rule
needs from earlier batches is each key's open session and the time of its last user event. These
rows are the stream's memory; a batch is labelled against them like new events against stored
ones (:func:`sessionweave.operators.sessionize.enrich_sessions`), so a hot key is cut into slices
here too. A session that can take no further event is forgotten.

Each batch writes its labels and its memory under its own number and reads the memory of the
batch before. A batch that is repeated after a stop thus replaces what it wrote: no event is lost
or labelled twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionweave.functions.columns import is_user_event
from sessionweave.operators.sessionize import EVENT_COLUMNS, enrich_sessions
from sessionweave.operators.skew import ROWS_OF_A_SHORT_TASK
from sessionweave.schema import DEFAULT_GAP_MINUTES, MS_PER_MINUTE, SESSION_SCHEMA, USER_EVENTS
from sessionweave.sources import files


def open_sessions(
    remembered: DataFrame, labelled: DataFrame, *, gap_minutes: int = DEFAULT_GAP_MINUTES, user_events: Iterable[str] = USER_EVENTS
) -> DataFrame:
    """Per key the last user event whose session later events can still join.

    That is so up to the session gap after it, counted from the latest event of the batch.
    """
    latest = labelled.agg(F.max("timestamp")).scalar()
    users = remembered.unionByName(labelled.where(is_user_event("event", tuple(user_events))))
    # Few events are that late, so they are picked before any are grouped.
    users = users.where(F.coalesce(latest - F.col("timestamp") <= gap_minutes * MS_PER_MINUTE, F.lit(True)))
    last = F.max_by(F.struct("timestamp", "event", "session_id"), "timestamp").alias("_last")
    kept = users.groupBy("device_id", "product").agg(last)
    return kept.select("device_id", F.col("_last.timestamp"), F.col("_last.event"), "product", F.col("_last.session_id"))


def start_live_labels(
    spark: SparkSession,
    events: DataFrame,
    *,
    output_path: str,
    memory_path: str,
    checkpoint: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    user_events: Iterable[str] = USER_EVENTS,
    available_now: bool = True,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Label a stream of typed events; rows land in ``output_path`` by ``batch_id``.

    ``after_batch`` is called with the number of each batch once it is written; an exception
    there stops the stream before the batch counts as done.
    """
    user_events = tuple(user_events)
    own: list[str] = []  # memories that this very run wrote

    def process(batch: DataFrame, batch_id: int) -> None:
        before = files.join(memory_path, f"batch={batch_id - 1}")
        reader = spark.read.schema(SESSION_SCHEMA)
        remembered = reader.parquet(before) if batch_id else spark.createDataFrame([], SESSION_SCHEMA)
        labelled = enrich_sessions(
            batch.select(*EVENT_COLUMNS),
            remembered,
            gap_minutes=gap_minutes,
            user_events=user_events,
            min_slice_rows=ROWS_OF_A_SHORT_TASK,
        )
        # The batch's own folder, which a repeated batch replaces.
        written = files.join(output_path, f"batch_id={batch_id}")
        labelled.write.mode("overwrite").parquet(written)
        mine = reader.parquet(written)
        memory = files.join(memory_path, f"batch={batch_id}")
        open_sessions(remembered, mine, gap_minutes=gap_minutes, user_events=user_events).write.mode("overwrite").parquet(memory)
        own.append(memory)
        if after_batch:
            after_batch(batch_id)
        # A repeated batch reads the memory before its own; older ones are done with.
        while len(own) > 2:
            files.delete(spark, own.pop(0))

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
