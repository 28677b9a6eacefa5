"""CSV files give back what was written.  The texts are made up for the test."""

import datetime as dt
import tempfile

from tidemark.plans.publish_jobs import export_stage_csv, stage_csv_tables
from tidemark.sources.csv_files import read_csv, write_csv


def test_every_value_survives(spark):
    texts = [None, "", " ", "  padded ", "007", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", '\\"', "two\nlines", "win\r\nline", "old\rmac",
             "Ünï 漢 🙂", "null", "NaN", "#note", "\\N", "tab\tbed", "\n", "'", "a\\", ',"', '",\n"']
    stamp = dt.datetime(2024, 2, 29, 1, 2, 3, 456789)
    rows = [(t, t, x, i if t else None, dt.date(2024, 2, 29), stamp if i % 2 else None)
            for i, t in enumerate(texts) for x in (0.1 + 0.2, -1e-300, float("inf"), None)]
    table = spark.createDataFrame(rows, "first string, text string, x double, n bigint, d date, at timestamp")
    path = tempfile.mkdtemp(prefix="csv-") + "/table"
    write_csv(table.repartition(3), path)
    assert sorted(map(repr, read_csv(spark, path, table.schema).collect())) == sorted(map(repr, table.collect()))


def test_exported_stages_read_back_as_written(spark, data_dir):
    tables = {key: table.persist() for key, table in stage_csv_tables(spark, f"{data_dir}/sf0.001").items()}
    out = tempfile.mkdtemp(prefix="stages-")
    found = {(r["stage"], r["table_name"]): (r["rows"], r["columns"]) for r in export_stage_csv(tables, out).collect()}
    assert {name: columns for (_, name), (_, columns) in found.items()} == {
        "prices": 7, "articles": 10, "prices_with_technicals": 20, "sentiment_with_features": 16, "modeling_dataset": 52}
    for (stage, name), table in tables.items():
        back = read_csv(spark, f"{out}/{stage}/{name}", table.schema)
        assert found[stage, name][0] == table.count() > 0
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect())), name
