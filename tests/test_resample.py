"""Taking each period's last row whole equals looking for every column's last value."""

import datetime as dt
import random

import pytest

from tickerscope.operators.resample import resample_filled, resample_last


@pytest.mark.parametrize("periodicity", ["M", "Q", "Y"])
def test_last_rows_equal_last_values(spark, periodicity):
    rng = random.Random(1)
    rows = [(t, dt.date(2023, 1, 1) + dt.timedelta(d), rng.random(), rng.choice([None, "a", "b"]), rng.choice([None, None, None, "2:1"]))
            for t in ("A", "B") for d in range(500) if rng.random() < 0.2]
    frame = spark.createDataFrame(rows, "ticker string, date date, x double, currency string, split string").repartition(3)
    found = resample_filled(frame, periodicity, ["currency", "split"])
    want = resample_last(frame, periodicity, ["x", "currency", "split"], date_name="date")
    assert found.columns == want.columns and sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
