"""Sectors as of a date, and ranks within them."""

import datetime as dt

import pytest

from tickerscope.operators.sectors import rank_in_sector, with_sector
from tickerscope.plans import prepare, rank

HISTORY = "ticker string, effective_from date, sector string, recorded_at timestamp"


def day(n):
    return dt.date(2024, 1, n)


def test_sector_as_of_the_date(spark):
    at = [dt.datetime(2024, 2, n) for n in range(1, 4)]
    history = spark.createDataFrame([
        ("A", day(5), "Old", at[0]), ("A", day(5), " Energy\t", at[1]), ("A", day(5), " Energy\t", at[1]),
        ("A", day(10), None, at[0]), ("A", day(20), " ", at[0]), ("A", day(25), "BANKS", at[0])], HISTORY)
    rows = spark.createDataFrame([("A", day(n)) for n in (4, 5, 9, 10, 20, 24, 25, 30)] + [("B", day(9))], "ticker string, date date")
    got = {(r.ticker, r.date.day): r.sector for r in with_sector(rows, history).collect()}
    assert got == {("A", 4): None, ("A", 5): "energy", ("A", 9): "energy", ("A", 10): None, ("A", 20): None,
                   ("A", 24): None, ("A", 25): "banks", ("A", 30): "banks", ("B", 9): None}


def test_scores_compare_with_the_own_sector(spark):
    now = dt.datetime(2024, 2, 1)
    history = spark.createDataFrame([(t, day(1), s, now) for t, s in zip("ABCDE", ["x", "X ", "x", "y", None])], HISTORY)
    panel = spark.createDataFrame(
        [("A", day(1), day(9), 1.0, 9.0), ("B", day(1), day(9), 3.0, 5.0), ("C", day(1), day(9), 2.0, 1.0),
         ("D", day(1), day(9), 7.0, 7.0), ("E", day(1), day(9), 8.0, 8.0), ("F", day(1), day(9), None, 8.0)],
        "ticker string, period date, date date, market_cap double, pe_ratio double")
    got = {r.ticker: (r.sector, r.score, r.sector_rank, r.sector_rows) for r in rank_in_sector(panel, history).collect()}
    # B: (1 + 0.5) / 2, C: (0.5 + 1) / 2, a tie that the name breaks; one stock alone: (0 + 1) / 2.
    assert got == {"A": ("x", 0.0, 3, 3), "B": ("x", 0.75, 1, 3), "C": ("x", 0.75, 2, 3), "D": ("y", 0.5, 1, 1), "E": (None,) * 4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_complete_panel_row_once(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = rank.sector_relative_screen(spark, base).collect()
    assert len({(r.ticker, r.period) for r in rows}) == len(rows) == rank.minmax_scale(spark, base).count()
    assert all(r.score is None if r.sector is None else 0 <= r.score <= 1 and 1 <= r.sector_rank <= r.sector_rows for r in rows)
