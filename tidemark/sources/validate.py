"""Rule violations in raw price or sentiment rows, reported per source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED = {
    "price": ["date", "ticker", "close"],
    "sentiment": ["date", "ticker", "sentiment_score"],
}


class ValidationError(ValueError):
    """Raised by :func:`validate_table` with ``fail=True`` when rules are broken."""


def violations(raw: DataFrame, kind: str = "price") -> DataFrame:
    """``(source_file, rule, violations)`` for every rule broken at least once.

    Rules: ``null_<column>`` per required column, ``nan_<column>`` per required
    double column, and ``duplicate_key``: rows beyond the first per
    ``(ticker, date)`` within a file, identical rows included.
    """
    if kind not in REQUIRED:
        raise ValueError(f"kind must be one of {sorted(REQUIRED)}, not {kind!r}")
    required = REQUIRED[kind]
    missing = [c for c in required + ["source_file"] if c not in raw.columns]
    if missing:
        raise ValidationError(f"{kind} rows lack required columns {missing}")
    types = {f.name: f.dataType for f in raw.schema.fields}
    counts = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required]
    counts += [F.count_if(F.coalesce(F.isnan(c), F.lit(False))).alias(f"nan_{c}") for c in required
               if isinstance(types[c], (T.DoubleType, T.FloatType))]
    per_file = raw.groupBy("source_file").agg(*counts)
    rules = [c for c in per_file.columns if c != "source_file"]
    long = per_file.unpivot(["source_file"], rules, "rule", "violations")
    dupes = (raw.groupBy("source_file", "ticker", "date").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("source_file").agg(F.sum(F.col("n") - 1).alias("violations"))
             .select("source_file", F.lit("duplicate_key").alias("rule"), "violations"))
    return long.unionByName(dupes).where(F.col("violations") > 0).select(
        "source_file", "rule", F.col("violations").cast("long").alias("violations"))


def validate_table(raw: DataFrame, kind: str = "price", fail: bool = False) -> DataFrame:
    """The violation table; with ``fail=True`` raise :class:`ValidationError` if it is not empty."""
    found = violations(raw, kind)
    if fail:
        first = found.limit(1).collect()
        if first:
            raise ValidationError(f"{kind} rows break rule {first[0]['rule']} in {first[0]['source_file']}")
    return found
