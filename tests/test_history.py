"""Versions of records from export to export, on small made-up exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mrrkit.plans.history import read_history, take_in_export

RECORD = StructType([StructField("id", LongType()), StructField("status", StringType())])
DAYS = [dt.date(2024, month, 1) for month in (1, 2, 3, 4)]
EXPORTS = [
    [(1, "new"), (1, "new"), (2, None), (None, "lost")],
    [(1, "paid"), (2, None), (3, "new ")],
    [(1, "new"), (2, None), (3, "new")],
    [],
]


def _take(spark, path, i, rows=None, **how):
    take_in_export(spark.createDataFrame(EXPORTS[i] if rows is None else rows, RECORD), DAYS[i], path, RECORD, **how)


def _history(spark, path):
    return {tuple(r) for r in read_history(spark, path, RECORD).collect()}


def _by_hand(exports):
    """Runs of days on which each distinct row was held."""
    runs = set()
    for row in {r for rows in exports for r in rows}:
        since = None
        for day, rows in zip(DAYS, [*exports, None]):
            held = rows is not None and row in rows
            if held and since is None:
                since = day
            elif rows is not None and not held and since is not None:
                runs.add((*row, since, day))
                since = None
        if since is not None:
            runs.add((*row, since, None))
    return runs


def test_history_holds_each_run_of_each_version(spark, scratch):
    path = f"{scratch}/history"
    for i in range(len(EXPORTS)):
        _take(spark, path, i)
        assert _history(spark, path) == _by_hand(EXPORTS[: i + 1])


def test_taking_in_the_latest_export_again_changes_nothing(spark, scratch):
    path = f"{scratch}/history"
    _take(spark, path, 0)
    _take(spark, path, 1)
    before = _history(spark, path)
    _take(spark, path, 1)
    assert _history(spark, path) == before
    # A corrected delivery of the same day takes the place of the first one, also when nothing is left to store.
    _take(spark, path, 1, rows=EXPORTS[0])
    assert _history(spark, path) == _by_hand([EXPORTS[0], EXPORTS[0]])


def test_older_exports_are_refused_unless_starting_over(spark, scratch):
    path = f"{scratch}/history"
    _take(spark, path, 1)
    with pytest.raises(ValueError, match="2024-02-01"):
        _take(spark, path, 0)
    _take(spark, path, 0, start_over=True)
    assert _history(spark, path) == _by_hand(EXPORTS[:1])
