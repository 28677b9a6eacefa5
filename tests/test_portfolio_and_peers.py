"""Portfolios, peers and walk-forward tests on small tables.  All prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from tidemark.operators.portfolio import next_bar_returns

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(200)]


def test_next_bar_returns_end_with_the_last_bar_and_skip_zero_closes(spark):
    bars = spark.createDataFrame([("A", DAYS[0], 2.0), ("A", DAYS[3], 3.0), ("A", DAYS[4], 0.0), ("A", DAYS[5], 1.0)], "ticker string, date date, close double")
    assert [r["next_return"] for r in next_bar_returns(bars).orderBy("date").collect()] == [0.5, -1.0, None, None]
