"""CSV files that give back exactly what was written.

A missing value is an empty field and an empty text is ``""``, as in other tools;
quotes inside a text are doubled, and line breaks stay inside their quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: What stands for a missing field while reading, so that it isn't taken for an empty text; no text holds it.
_MISSING = "﷐missing﷐"


def write_csv(rows: DataFrame, path: str) -> None:
    rows.write.options(**_FORMAT, nullValue="", emptyValue='""', quoteAll=False).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_FORMAT, multiLine=True, nullValue=_MISSING, emptyValue="", mode="FAILFAST",
                                             maxCharsPerColumn=-1).csv(path)
