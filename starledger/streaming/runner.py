"""Streaming query runner that commits each micro-batch to a database exactly once."""

import logging
import threading
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.times import instant
from starledger.session import default_settings
from starledger.sources.database import Change, Database
from starledger.sources.filesystem import literal_path
from starledger.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

# Query defaults, unless overridden in the Spark session: keep state on disk instead of the heap,
# and merge a high-volume user's rows into session windows before the shuffle.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_MAX_EVENT_TIME = datetime(9000, 1, 1, tzinfo=UTC)
_start_lock = threading.Lock()


class StreamEndedError(RuntimeError):
    """Raised when a stream receives new input after its windows were finalized."""


class StreamJob:
    """A named streaming job that stores its checkpoint inside its target database.

    With a trigger `interval` such as "5 minutes", it runs until stopped. Otherwise it processes
    the available input and stops, and the next run resumes from the checkpoint.
    """

    def __init__(
        self, database: Database, name: str, interval: str | None = None
    ) -> None:
        self.database = database
        self.name = name
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._folder = f"{database.path}/_streams/{name}"
        self._end_signal = f"{self._folder}/end/signal.txt"

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[Change, DataFrame], object],
        on_commit: Callable[[Change], None] | None = None,
    ) -> StreamingQuery:
        """Pass each non-empty micro-batch to `write_batch`, and call `on_commit` after the commit.

        The batch ID is committed atomically with the writes. If Spark replays a committed batch
        after a failure, it is detected by its ID and the write is skipped.
        """
        spark = self.database.spark

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark), self.database.change() as change:
                # Evaluate replayed batches too, since that is what persists the query's state.
                df = materialize(batch, spark)
                if batch_id > change.bookmarks.get(self.name, -1) and not df.isEmpty():
                    write_batch(change, df)
                    change.bookmarks[self.name] = batch_id
            if on_commit:
                on_commit(change)
            logger.info("%s: batch %d is done", self.name, batch_id)

        writer = stream.writeStream.foreachBatch(process_batch).trigger(**self._trigger)
        # A query clones the Spark session on startup, so the settings can be restored afterwards.
        with _start_lock, default_settings(spark, _stream_settings(spark)):
            return writer.start(checkpointLocation=f"{self._folder}/checkpoint")

    def with_watermark(
        self, stream: DataFrame, column: str, delay_seconds: int
    ) -> DataFrame:
        """Apply `withWatermark`, allowing `declare_end` to advance the watermark past all rows."""
        marked = self.with_end_marker(stream, column)
        watermarked = marked.withWatermark(column, f"{delay_seconds} seconds")
        return watermarked.filter(col(column) < instant(_MAX_EVENT_TIME))

    def with_end_marker(self, stream: DataFrame, column: str) -> DataFrame:
        """Add a sentinel row with a far-future time in `column` once `declare_end` is called."""
        signal = self.database.spark.readStream.text(
            f"{literal_path(self._folder)}/{{end}}"
        )
        defaults = [
            lit(0).cast(field.dataType).alias(field.name) for field in stream.schema
        ]
        return stream.union(
            signal.select(defaults).withColumn(column, instant(_MAX_EVENT_TIME))
        )

    def declare_end(self, input_state: str) -> None:
        """Mark the input complete so all windows close. `input_state` is a one-line fingerprint."""
        self.database.files.claim(self._end_signal, input_state)

    def require_open_for(self, input_state: str) -> None:
        """Raise `StreamEndedError` if the end was declared with a different `input_state`."""
        fs = self.database.files
        if (
            fs.exists(self._end_signal)
            and fs.read_text(self._end_signal) != input_state
        ):
            raise StreamEndedError(
                f"{self.name} in {self.database.path} has ended; start it anew"
            )


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return STREAM_SETTINGS
    # State partitions are never coalesced, and the overhead of 200 dominates in local mode.
    return STREAM_SETTINGS | {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
    }
