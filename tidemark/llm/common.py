"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_path


def texts(column: pa.Array) -> Iterator[str]:
    """The values of one Arrow batch as text, null as empty; one at a time, so that long texts don't pile up."""
    for value in column:
        yield value.as_py() or ""


def small_batches(batches: Iterable[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows in smaller batches, so that results leave the worker before many have piled up."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def over_batches(function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> Callable:
    """``function`` with the type hints by which Spark knows that it takes and gives batches.

    When a task ends, its worker process gives back the memory of its batches.
    """

    def batchwise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return batchwise


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, parts: int) -> Column:
    """A repeatable fold number from 0 to ``parts - 1`` of each document."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def spread(column: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) of each value, to draw samples by."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(column)), F.lit(1 << 30)) / float(1 << 30)
