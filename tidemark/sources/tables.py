"""Reading the stored tables and checking their schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaError(ValueError):
    """A table lacks a required column or has it with the wrong type."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


_KINDS = {
    "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
    "timestamp": (T.TimestampType, T.TimestampNTZType),
    "string": (T.StringType,),
    "double": (T.DoubleType, T.FloatType, T.DecimalType, T.LongType, T.IntegerType),
    "integer": (T.LongType, T.IntegerType, T.ShortType),
}


def require_columns(df: DataFrame, required: dict[str, str], table: str) -> DataFrame:
    """Check that ``df`` has each required column with a type of the named kind.

    Kinds are ``date``, ``timestamp``, ``string``, ``double`` (any numeric) and
    ``integer``.  Extra columns pass through.  Raises :class:`SchemaError`.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in fields]
    if missing:
        raise SchemaError(f"{table}: missing required columns {missing}")
    wrong = [f"{c} ({fields[c].simpleString()}, expected {k})" for c, k in required.items()
             if not isinstance(fields[c], _KINDS[k])]
    if wrong:
        raise SchemaError(f"{table}: wrong column types {wrong}")
    return df


def nan_to_null(column: str | Column) -> Column:
    """A double column with NaN replaced by NULL (NaN compares greater than any number in Spark)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def is_nan(column: str) -> Column:
    """True only for a non-null NaN."""
    return F.coalesce(F.isnan(F.col(column)), F.lit(False))
