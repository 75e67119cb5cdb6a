"""Live feeds over the ride topic: heatmap, rolling revenue, record dump,
event-time cell counts and the revenue changelog.

The ``*_stream`` functions turn a stream of topic messages into the feed's
rows and work on a static table too.  ``start_feed`` runs one with a
checkpoint, an update-mode changelog and a topic or text sink.

Arrival time is the message's broker timestamp.  Windowed counts keep
state per window; a watermark on the window's time column bounds that
state, so old windows are dropped instead of accumulating forever.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridewire.functions.timefn import seconds
from ridewire.functions import grid, payload
from ridewire.operators import ingest
from ridewire.schemas import PERMISSIVE_RIDE
from ridewire.session import folder_exists
from ridewire.sources.sinks import BatchLedger


def strict_rides_with_arrival(messages: DataFrame, clock: str = "message") -> DataFrame:
    """Strictly valid ride records with their arrival time.

    ``clock="message"`` takes the broker's timestamp, which replays give
    back unchanged; ``clock="processing"`` stamps each micro-batch with the
    time it is processed, the arrival clock of a purely live job.
    """
    checked = ingest.with_validation(messages).where(F.col("reason").isNull())
    arrival = F.current_timestamp() if clock == "processing" else F.col("timestamp")
    return checked.select(*payload.strict_fields(F.col("v")), arrival.alias("arrival_ts"))


def _window_bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def _cell_message(*extra: str) -> Column:
    return F.to_json(
        F.struct("key", "latitude", "longitude", "ridesCount", *extra),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"},
    )


def cell_heatmap_stream(
    valid: DataFrame, window: str = "1 second", watermark: str = "1 minute"
) -> DataFrame:
    """Valid points per grid cell per arrival window, with a JSON message per row."""
    indexed = grid.with_cell_index(valid.withWatermark("arrival_ts", watermark))
    counts = indexed.groupBy(F.window("arrival_ts", window), "lat_idx", "lon_idx").agg(
        F.count(F.lit(1)).alias("ridesCount")
    )
    rows = counts.select(*_window_bounds(), *grid.cell_columns(), "ridesCount")
    return rows.withColumn("value", _cell_message("window_start", "window_end"))


def _revenue_message() -> Column:
    return F.to_json(
        F.struct("dollar_per_minute", "window_start", "window_end"),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"},
    )


def rolling_revenue_stream(
    valid: DataFrame, length: str = "60 seconds", slide: str = "3 seconds", watermark: str = "1 minute"
) -> DataFrame:
    """Metered dollars per sliding arrival window, with a JSON message per row."""
    sums = (
        valid.withWatermark("arrival_ts", watermark)
        .groupBy(F.window("arrival_ts", length, slide))
        .agg(F.sum(F.col("meterIncrement").cast("double")).alias("dollar_per_minute"))
    )
    rows = sums.select(*_window_bounds(), "dollar_per_minute")
    return rows.withColumn("value", _revenue_message())


def record_dump_stream(messages: DataFrame) -> DataFrame:
    """Strictly valid messages re-read permissively, each with its JSON line."""
    return ingest.valid_record_dump(messages, topic=None)


def event_time_cell_counts_stream(
    messages: DataFrame, window: str = "1 second", watermark: str = "60 seconds"
) -> DataFrame:
    """Points per grid cell per event-time window; late rows leave closed windows alone."""
    rides = messages.select(*payload.permissive_fields(payload.utf8_text("value"), PERMISSIVE_RIDE))
    usable = rides.where(F.col("timestamp").isNotNull() & grid.has_coordinates())
    indexed = grid.with_cell_index(usable.withWatermark("timestamp", watermark))
    counts = indexed.groupBy(F.window("timestamp", window), "lat_idx", "lon_idx").agg(
        F.count(F.lit(1)).alias("ridesCount")
    )
    rows = counts.select(*_window_bounds(), *grid.cell_columns(), "ridesCount")
    return rows.withColumn("value", _cell_message("window_start", "window_end"))


def revenue_changelog_stream(
    messages: DataFrame, length: str = "60 seconds", slide: str = "10 seconds", watermark: str = "60 seconds"
) -> DataFrame:
    """Event-time revenue per sliding window; in update mode each trigger
    emits only the windows whose sums changed."""
    rides = messages.select(*payload.permissive_fields(payload.utf8_text("value"), PERMISSIVE_RIDE))
    sums = (
        rides.withWatermark("timestamp", watermark)
        .groupBy(F.window("timestamp", length, slide))
        .agg(
            F.sum(F.col("meter_increment").cast("double")).alias("revenue"),
            F.count(F.lit(1)).alias("points"),
        )
    )
    return sums.select(*_window_bounds(), "revenue", "points")


@dataclass
class ArrivalTotals:
    """Totals of arrival-time windows that no late partition can fall out of.

    Counts and sums add up, so each micro-batch stores its own partial result
    and the totals of the windows it touched are summed from all of them.
    There is no watermark and no state to expire.  Partials lie under
    ``hour=<h>/batch_id=<n>``: a batch reads only the hours it touches, and a
    replayed batch replaces its own.  ``root`` belongs inside the query's
    checkpoint folder, so a new checkpoint starts from nothing.

    ``partial`` maps valid rides to one row per window or pane with a
    ``total`` column; ``finish`` turns totals into output rows.  With
    ``length`` and ``slide`` (seconds), partials are panes of sliding windows.
    """

    root: str
    total: str
    partial: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    output: Callable[[DataFrame, int], None]
    length: int = 0
    slide: int = 0

    def _windows(self, panes: DataFrame) -> DataFrame:
        """The windows that hold each pane whole; panes are as long as the common divisor allows."""
        if not self.slide:
            return panes
        start = F.unix_seconds("window_start")
        earliest = start + math.gcd(self.length, self.slide) - self.length
        starts = F.sequence(earliest + F.pmod(-earliest, F.lit(self.slide)), start - F.pmod(start, F.lit(self.slide)), F.lit(self.slide))
        spread = panes.withColumn("window_start", F.explode(F.transform(starts, F.timestamp_seconds)))
        return spread.withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(self.length)))

    def _stored(self, like: DataFrame, hours: set[int]) -> DataFrame:
        """Partials of all micro-batches in some hours; no other hour's folder is opened."""
        spark = like.sparkSession
        folders = [f"{self.root}/hour={h}" for h in sorted(hours)]
        folders = [folder for folder in folders if folder_exists(spark, folder)]
        return spark.read.schema(like.schema).option("basePath", self.root).parquet(*folders) if folders else like

    def __call__(self, valid: DataFrame, batch_id: int) -> None:
        hour = F.call_function("div", F.unix_seconds("window_start"), F.lit(3600))
        own = self.partial(valid).withColumn("hour", hour).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            (own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", "batch_id").parquet(self.root))
            # windows reach as many hours from their panes as they are long
            reach = -(-self.length // 3600) if self.slide else 0
            hours = {h + d for (h,) in own.select("hour").distinct().collect() for d in range(-reach, reach + 1)}
            keys = [c for c in own.columns if c not in (self.total, "hour", "batch_id")]
            touched = self._windows(own).select(*keys).distinct()
            totals = self._windows(self._stored(own, hours)).groupBy(*keys).agg(F.sum(self.total).alias(self.total))
            self.output(self.finish(totals.join(touched, keys, "left_semi")), batch_id)
        finally:
            own.unpersist()


def heatmap_totals(root: str, output: Callable, window: str = "1 second") -> ArrivalTotals:
    """Valid points per cell and arrival window, from per-batch counts."""
    return ArrivalTotals(
        root, "ridesCount", lambda valid: cell_heatmap_stream(valid, window).drop("value"),
        lambda rows: rows.withColumn("value", _cell_message("window_start", "window_end")), output)


def revenue_totals(root: str, output: Callable, length: str = "60 seconds", slide: str = "3 seconds") -> ArrivalTotals:
    """Metered dollars per sliding arrival window, from per-batch sums of panes."""
    length_s, slide_s = int(seconds(length)), int(seconds(slide))
    pane = f"{math.gcd(length_s, slide_s)} seconds"
    return ArrivalTotals(
        root, "dollar_per_minute", lambda valid: rolling_revenue_stream(valid, pane, pane).drop("value"),
        lambda rows: rows.withColumn("value", _revenue_message()), output, length_s, slide_s)


@dataclass
class FeedOutput:
    """Where a feed's micro-batches go: a changelog ledger plus optional writers."""

    ledger: BatchLedger
    writers: list[Callable[[DataFrame, int], None]]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.ledger.write(batch, batch_id)
            for write in self.writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print a micro-batch's first rows on the driver's console, as the feed publishes them."""
    print(f"Batch: {batch_id}")
    batch.show(truncate=False)


def start_console(rows: DataFrame, checkpoint: str, output_mode: str = "update",
                  trigger: dict | None = None) -> StreamingQuery:
    """Print each trigger's rows on the driver's console, for watching a feed."""
    return (
        rows.writeStream.format("console").option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def start_feed(
    rows: DataFrame,
    name: str | None,
    checkpoint: str,
    output: FeedOutput,
    output_mode: str = "update",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a feed with its own checkpoint; ``trigger`` defaults to draining
    what is available and stopping (``{"availableNow": True}``)."""
    trigger = trigger or {"availableNow": True}
    writer = rows.writeStream
    if name:
        writer = writer.queryName(name)
    return (
        writer.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(output)
        .trigger(**trigger)
        .start()
    )
