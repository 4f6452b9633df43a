"""Base classes for streaming jobs: directories, lifecycle, and state persisted between micro-batches."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cabtally.schema import ARRIVAL_ORDER, REPORT_FIELDS, TABLE_SCHEMAS
from cabtally.session import PARQUET_SETTINGS, overridden
from cabtally.sources import files
from cabtally.sources.scratch import cached, short_lived
from cabtally.sources.versioned import (
    NO_VERSION,
    AppendTable,
    KeyedTable,
    VersionedTable,
)

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class ArrivalOrderError(ValueError):
    """Raised when a batch contains a message that arrived before a message in a previous batch."""


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job over files arriving in `input_dir`. All state is persisted, so it can be stopped at any time.

    `state_partitions` overrides the session's shuffle partition count, which Spark pins on the first start.
    """

    FEED_COLUMNS: ClassVar[tuple[str, ...]] = (*ARRIVAL_ORDER, *REPORT_FIELDS)
    SETTINGS: ClassVar[Mapping[str, str]] = {}

    spark: SparkSession
    input_dir: str
    output_dir: str
    checkpoint_dir: str
    _: KW_ONLY
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with the given Spark `trigger` options. By default, batches run back to back."""
        return self._launch(**trigger)

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer().option("checkpointLocation", self.checkpoint_dir)
        shuffle_settings = (
            {SHUFFLE_PARTITIONS_SETTING: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A query copies the session config on start, so the override is only needed until then.
        with overridden(
            self.spark, {**PARQUET_SETTINGS, **self.SETTINGS, **shuffle_settings}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, **trigger: str | bool) -> None:
        """Start the query and block until it terminates. With the default trigger, it only terminates on failure."""
        with overridden(self.spark, PARQUET_SETTINGS):
            self.start(**trigger).awaitTermination()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.run(availableNow=True)

    def finish(self) -> None:
        """Process all available files as the final input and flush any buffered output."""
        self.catch_up()

    def read_feed(self) -> DataFrame:
        """Stream the job's `FEED_COLUMNS` from Parquet message files. The files must appear in arrival order."""
        return (
            self._reader()
            .schema(TABLE_SCHEMAS["trip_feed"])
            .parquet(self.input_dir)
            .select(*self.FEED_COLUMNS)
        )

    def read_lines(self) -> DataFrame:
        """Stream trip lines from text files into a `line_text` column."""
        return (
            self._reader().text(self.input_dir).withColumnRenamed("value", "line_text")
        )

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )


class BoundedStreamJob(StreamJob):
    """A job that finalizes its state at end of input. Later input raises an error instead of being silently dropped."""

    @abstractmethod
    def close(self) -> None:
        """Flush buffered output. Must be idempotent, including when retried after a failure."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        if files.exists(self.spark, self._end_note):
            raise RuntimeError(f"The stream at {self.checkpoint_dir} has been finished")
        return super().start(**trigger)

    def finish(self) -> None:
        if not files.exists(self.spark, self._end_note):
            self.catch_up()
            files.write_small_file(
                self.spark,
                self._end_note,
                str(files.get_total_bytes(self.spark, self.input_dir)),
            )
        self.close()
        if files.get_total_bytes(self.spark, self.input_dir) > int(
            files.read_small_file(self.spark, self._end_note)
        ):
            raise RuntimeError(
                f"Files came to {self.input_dir} after its stream was finished, and do not count"
            )

    @property
    def _end_note(self) -> str:
        return f"{self.checkpoint_dir}/input_bytes_at_end"


@dataclass(frozen=True)
class BatchStateStore:
    """State persisted between batches. Spark replays at most the last batch, so two alternating slots are enough."""

    slots: VersionedTable

    def before(self, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch."""
        return self.slots.read_version((batch_id - 1) % 2 if batch_id else NO_VERSION)

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save `df` as state for the next batch and read it back from storage."""
        self.slots.write(df, batch_id % 2)
        return self.before(batch_id + 1)


class BatchwiseJob(StreamJob):
    """A job that processes micro-batches with `foreachBatch`, so it can pre-aggregate, sort and split hot keys.

    Spark's per-key stateful operators would send all rows of a hot key to one task. Batch N only writes
    version N of each table, and its output depends only on the batch and on earlier versions. Writes are
    therefore idempotent when Spark replays a batch after a failure.
    """

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose new or updated rows form each micro-batch."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def writer(self) -> DataStreamWriter:
        return (
            self.source()
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived(self.spark):
            self.process(batch, batch_id)

    def carried(self, name: str, schema: str) -> BatchStateStore:
        """Return a named store for state between batches, located in the checkpoint directory."""
        return BatchStateStore(
            VersionedTable(self.spark, f"{self.checkpoint_dir}/{name}", schema)
        )


class OrderedJob(BatchwiseJob):
    """A job that needs batches in arrival order for correct results and fails on an out-of-order batch.

    Each batch is read once and cached for both the order check and subsequent processing.
    """

    def arrival(self) -> Column:
        """Return an integer-valued sort key that orders the rows of `source` by arrival."""
        return F.col("arrival")

    def last_arrival_before(self, batch_id: int) -> int | None:
        """Return the maximum `arrival` across previous batches, or None if they had no rows."""
        return json.loads(
            files.read_small_file(self.spark, self._arrival_note(batch_id - 1))
            or "null"
        )

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            min_arrival, max_arrival = batch.agg(
                F.min(self.arrival()), F.max(self.arrival())
            ).first()
            high_water_mark = self.last_arrival_before(batch_id)
            if (
                None not in (min_arrival, high_water_mark)
                and min_arrival < high_water_mark
            ):
                raise ArrivalOrderError(
                    f"Batch {batch_id} of {self.input_dir} goes back before an earlier batch's end"
                )
            high_water_mark = (
                high_water_mark if max_arrival is None else int(max_arrival)
            )
            files.write_small_file(
                self.spark, self._arrival_note(batch_id), json.dumps(high_water_mark)
            )
            super()._take_batch(batch, batch_id)

    def _arrival_note(self, batch_id: int) -> str:
        return f"{self.checkpoint_dir}/last_arrival_{batch_id % 2}"


class TableJob(BatchwiseJob):
    """A job that writes to one versioned table. By default, each batch is written unchanged."""

    SCHEMA: ClassVar[str]

    @property
    @abstractmethod
    def table(self) -> AppendTable | KeyedTable:
        """The output table in `output_dir`."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        if (
            not files.list_names(self.spark, self.checkpoint_dir)
            and self.table.latest_version() != NO_VERSION
        ):
            raise FileExistsError(
                f"{self.table.path} was written by a stream with another checkpoint"
            )
        return super().start(**trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class UpsertJob(TableJob):
    """A job that upserts each batch's changed rows into a keyed table."""

    KEYS: ClassVar[tuple[str, ...]]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.output_dir, self.SCHEMA, self.KEYS)


class AppendJob(TableJob):
    """A job that writes to an append-only table."""

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.output_dir, self.SCHEMA)


class BufferingJob(BoundedStreamJob, AppendJob):
    """A job that buffers rows until later input finalizes them or the input ends."""

    @abstractmethod
    def held_back(self, batch_id: int) -> DataFrame:
        """Return the buffered rows to flush if the input ends before this batch."""

    def release(self, batch_id: int) -> None:
        """Flush the buffered rows to the output table as version `batch_id`."""
        self.table.write(self.held_back(batch_id), batch_id)

    def close(self) -> None:
        # Record the final version in a marker file so that a retry overwrites the same version.
        marker_path = f"{self.checkpoint_dir}/closing_version"
        if not files.exists(self.spark, marker_path):
            files.write_small_file(
                self.spark, marker_path, str(self.table.latest_version() + 1)
            )
        self.release(int(files.read_small_file(self.spark, marker_path)))
