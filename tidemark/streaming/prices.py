"""Continuous upsert of arriving price rows into the clean bar table.

Price rows arrive as files in any order, in any number of micro-batches, and
late rows (loaded long after their date) are merged like any other.  Each
micro-batch:

* sets unusable rows aside in the quarantine, tagged with the reason, and
* reduces its valid rows to one row per ``(ticker, date)``, the greatest
  ``loaded_at`` winning, and writes them as that batch's upsert.

Both writes go to a folder named by the batch id and overwrite it, so a batch
that is replayed after a failure rewrites exactly what it wrote before.  The
bar table is the merge of all upserts: per key, the row with the greatest
``loaded_at``.  Taking a maximum is associative, commutative and idempotent,
so neither arrival order, batch boundaries, restarts nor replays change the
result, which always equals a clean load of every row seen so far.

Progress is kept in the query's checkpoint folder (which must be on shared
storage on a cluster), so a restarted query resumes after the last committed
batch without losing or repeating files.  :func:`compact_bar_table` folds the
upserts into one snapshot when their number grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.prices import BAR_COLUMNS, price_row_problem, valid_price_rows
from tidemark.sources.tables import nan_to_null

RAW_PRICE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

_ROW_FIELDS = ["loaded_at", "open", "high", "low", "close", "volume"]


@dataclass
class BarTableLayout:
    """Folders of a streamed bar table: upserts, quarantine and the query checkpoint."""

    root: str

    @property
    def upserts(self) -> str:
        return f"{self.root}/upserts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"


def _winner_rows(valid: DataFrame) -> DataFrame:
    """One row per key with its winning load kept as a struct (greatest loaded_at, then values)."""
    return valid.groupBy("ticker", "date").agg(F.max(F.struct(*[F.col(c) for c in _ROW_FIELDS])).alias("row"))


COMPACT_EVERY = 50


def upsert_batch(batch: DataFrame, batch_id: int, layout: BarTableLayout, compact_every: int = COMPACT_EVERY
                 ) -> None:
    """Write one micro-batch: quarantined rows and its per-key winners, both tagged with the batch id.

    Every ``compact_every`` batches the upserts so far are folded into a
    snapshot, so that reading the table never merges more than that many
    batch folders beyond the latest snapshot.
    """
    batch = batch.persist()
    try:
        (batch.withColumn("reason", price_row_problem()).where(F.col("reason").isNotNull())
         .write.mode("overwrite").parquet(f"{layout.quarantine}/batch={batch_id:012d}"))
        (_winner_rows(valid_price_rows(batch)).select("ticker", "date", "row.*")
         .write.mode("overwrite").parquet(f"{layout.upserts}/batch={batch_id:012d}"))
    finally:
        batch.unpersist()
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        spark = batch.sparkSession
        compact_bar_table(spark, layout, batch_id, latest_snapshot(spark, layout, before=batch_id))


def start_price_ingest(spark: SparkSession, source: str, layout: BarTableLayout, available_now: bool = True,
                       max_files_per_trigger: int | None = None, processing_time: str | None = None,
                       file_pattern: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the upsert stream over the price files under ``source``.

    ``available_now`` processes every file present and stops (a scheduled
    run); otherwise the query keeps running with ``processing_time``.
    """
    reader = spark.readStream.schema(RAW_PRICE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, layout, compact_every))
              .option("checkpointLocation", layout.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


_UPSERT_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
                              + [f for f in RAW_PRICE_SCHEMA.fields if f.name in _ROW_FIELDS])
_BATCHED_SCHEMA = T.StructType(_UPSERT_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def _stored_rows(spark: SparkSession, layout: BarTableLayout, through: int | None) -> DataFrame:
    """Upserts after batch ``through`` plus, when given, the snapshot that folds batches up to it."""
    rows = spark.read.schema(_BATCHED_SCHEMA).parquet(layout.upserts)
    if through is None:
        return rows.drop("batch")
    snapshot = spark.read.schema(_UPSERT_SCHEMA).parquet(f"{layout.snapshots}/through={through:012d}")
    return rows.where(F.col("batch") > through).drop("batch").unionByName(snapshot)


def latest_snapshot(spark: SparkSession, layout: BarTableLayout, before: int | None = None) -> int | None:
    """The batch id folded by the newest snapshot (optionally only those before ``before``), or None."""
    from tidemark.sources.files import matching_files

    ids = []
    for path in matching_files(spark, f"{layout.snapshots}/through=*/_SUCCESS"):
        ids.append(int(path.rstrip("/").split("/")[-2].split("=")[1]))
    ids = [i for i in ids if before is None or i < before]
    return max(ids) if ids else None


def read_bar_table(spark: SparkSession, layout: BarTableLayout, through: int | None = None) -> DataFrame:
    """The current bar table: per key the greatest load over the latest snapshot and the later upserts.

    Each upsert already holds one row per key, so the merge is a partial
    aggregation before one shuffle on ``(ticker, date)``.  ``through`` names
    the snapshot written by :func:`compact_bar_table` (by default the newest
    complete one); batch folders up to it are pruned from the scan.
    """
    if through is None:
        through = latest_snapshot(spark, layout)
    merged = _winner_rows(_stored_rows(spark, layout, through))
    return merged.select(
        "date", "ticker", nan_to_null("row.open").alias("open"), nan_to_null("row.high").alias("high"),
        nan_to_null("row.low").alias("low"), F.col("row.close").alias("close"), F.col("row.volume").alias("volume"),
    ).select(*BAR_COLUMNS)


def compact_bar_table(spark: SparkSession, layout: BarTableLayout, through: int, previous: int | None = None) -> str:
    """Fold the upserts of batches up to ``through`` (and the ``previous`` snapshot) into a new snapshot.

    The winners keep their load times, so later upserts still merge with
    them correctly.  A replayed batch rewrites the same snapshot from the
    same inputs.
    """
    if previous is None:
        rows = spark.read.schema(_BATCHED_SCHEMA).parquet(layout.upserts).where(F.col("batch") <= through) \
            .drop("batch")
    else:
        rows = spark.read.schema(_BATCHED_SCHEMA).parquet(layout.upserts) \
            .where((F.col("batch") > previous) & (F.col("batch") <= through)).drop("batch") \
            .unionByName(spark.read.schema(_UPSERT_SCHEMA).parquet(f"{layout.snapshots}/through={previous:012d}"))
    path = f"{layout.snapshots}/through={through:012d}"
    _winner_rows(rows).select("ticker", "date", "row.*").write.mode("overwrite").parquet(path)
    return path
