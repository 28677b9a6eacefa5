"""Per-ticker daily news sentiment maintained as articles arrive.

Articles arrive as files in any order; an article for an old day updates that
day whenever it comes.  The daily statistics are a streaming aggregation keyed
by ``(ticker, date)``: Spark keeps each key's running aggregation buffers
(counts, sums, extremes, the deviation's moments) in the state store, and in
update mode every micro-batch emits the complete, current statistics of just
the keys it touched.  No watermark is set, because late articles must never be
dropped; the state therefore holds one entry per ticker-day, which grows with
the calendar and the ticker count, not with the article volume.

Each micro-batch writes its updated days to a folder named by the batch id
(overwritten on replay).  The daily table is, per key, the row from the
latest batch that touched it.  Every ``compact_every`` batches those rows
are folded into a snapshot, so a read merges the newest snapshot with at
most that many batch folders.  State and progress live in the checkpoint
folder, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.sentiment import daily_news_sentiment

ARTICLE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("seendate", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment_positive", T.DoubleType()),
    T.StructField("sentiment_negative", T.DoubleType()),
    T.StructField("sentiment_neutral", T.DoubleType()),
])

DAILY_COLUMNS = ["date", "ticker", "sentiment_score", "sentiment_std", "sentiment_min", "sentiment_max",
                 "sentiment_positive", "sentiment_negative", "sentiment_neutral", "news_count"]


@dataclass
class DailyNewsLayout:
    """Folders of the streamed daily news table: per-batch updates and the query checkpoint."""

    root: str

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"


COMPACT_EVERY = 50
_TYPES = {"date": T.DateType(), "ticker": T.StringType(), "news_count": T.LongType()}
_DAILY_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.DoubleType())) for c in DAILY_COLUMNS])
_BATCHED_SCHEMA = T.StructType(_DAILY_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def write_updates(updated: DataFrame, batch_id: int, layout: DailyNewsLayout, compact_every: int = COMPACT_EVERY
                  ) -> None:
    """Write the days one micro-batch changed, tagged with its batch id; compact every ``compact_every`` batches."""
    updated.select(*DAILY_COLUMNS).write.mode("overwrite").parquet(f"{layout.updates}/batch={batch_id:012d}")
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        spark = updated.sparkSession
        compact_daily_news(spark, layout, batch_id, latest_snapshot(spark, layout, before=batch_id))


def latest_snapshot(spark: SparkSession, layout: DailyNewsLayout, before: int | None = None) -> int | None:
    """The batch id folded by the newest complete snapshot (optionally only those before ``before``), or None."""
    from tidemark.sources.files import matching_files

    ids = [int(p.rstrip("/").split("/")[-2].split("=")[1])
           for p in matching_files(spark, f"{layout.snapshots}/through=*/_SUCCESS")]
    ids = [i for i in ids if before is None or i < before]
    return max(ids) if ids else None


def _daily_rows(spark: SparkSession, layout: DailyNewsLayout, after: int | None, through: int | None) -> DataFrame:
    """Update rows of batches in ``(after, through]`` plus the snapshot folding batches up to ``after``."""
    rows = spark.read.schema(_BATCHED_SCHEMA).parquet(layout.updates)
    if after is not None:
        rows = rows.where(F.col("batch") > after)
    if through is not None:
        rows = rows.where(F.col("batch") <= through)
    if after is not None:
        snap = spark.read.schema(_DAILY_SCHEMA).parquet(f"{layout.snapshots}/through={after:012d}")
        rows = rows.unionByName(snap.withColumn("batch", F.lit(after).cast("long")))
    return rows


def _latest_per_key(rows: DataFrame) -> DataFrame:
    values = [c for c in DAILY_COLUMNS if c not in ("date", "ticker")]
    latest = rows.groupBy("ticker", "date").agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select("date", "ticker", *[F.col(f"v.{c}").alias(c) for c in values])


def compact_daily_news(spark: SparkSession, layout: DailyNewsLayout, through: int, previous: int | None = None
                       ) -> str:
    """Fold the updates up to batch ``through`` (and the ``previous`` snapshot) into a new snapshot."""
    path = f"{layout.snapshots}/through={through:012d}"
    _latest_per_key(_daily_rows(spark, layout, previous, through)).write.mode("overwrite").parquet(path)
    return path


def start_news_daily(spark: SparkSession, source: str, layout: DailyNewsLayout, available_now: bool = True,
                     max_files_per_trigger: int | None = None, processing_time: str | None = None,
                     file_pattern: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stateful daily aggregation over the article files under ``source``."""
    reader = spark.readStream.schema(ARTICLE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    daily = daily_news_sentiment(reader.parquet(source))
    writer = (daily.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_updates(df, batch_id, layout, compact_every))
              .option("checkpointLocation", layout.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_news(spark: SparkSession, layout: DailyNewsLayout) -> DataFrame:
    """The current daily table: per key, the statistics of the latest batch (or snapshot) that touched it."""
    return _latest_per_key(_daily_rows(spark, layout, latest_snapshot(spark, layout), None))
