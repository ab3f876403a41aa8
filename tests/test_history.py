"""Status periods from changes in any order, and distances between tables, against plain loops."""

import datetime as dt
import random

import pytest

from staysight.operators import history
from staysight.operators.drift import column_drift

CHANGES = "change_id long, row_id long, new_status string, status_date string, recorded_at timestamp"


def _changes():
    """Invented changes: one busy booking, equal times and re-deliveries."""
    rng = random.Random(6)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 99]), rng.choice(["Canceled", "Check-Out", "No-Show"]), "n/a",
             dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 150))) for i in range(160)]
    return rows + rng.sample(rows, 20)


def _periods(changes):
    counted = {}
    for change_id, row_id, status, _, at in changes:
        counted[row_id, at] = max(counted.get((row_id, at), (-1, "")), (change_id, status))
    out = []
    for (row_id, at), (_, status) in sorted(counted.items()):
        if out and out[-1][0] == row_id and out[-1][3] == status:
            out[-1][4] += 1
            continue
        if out and out[-1][0] == row_id:
            out[-1][2], out[-1][5] = at, False
        out.append([row_id, at, None, status, 1, True])
    return sorted(map(tuple, out))


def test_late_changes_correct_the_stored_periods(spark, tmp_path):
    rows, rng = _changes(), random.Random(1)
    rng.shuffle(rows)
    for start, end in ((0, 70), (70, 75), (75, len(rows))):
        got = history.update_history(spark.createDataFrame(rows[start:end], CHANGES), str(tmp_path))
        assert sorted(map(tuple, got.collect())) == _periods(rows[:end])
    # A load that stopped before its changes were stored leaves periods that don't count.
    history.status_periods(spark.createDataFrame(rows[:1], CHANGES)).write.parquet(f"{tmp_path}/periods/load=3")
    assert sorted(map(tuple, history.read_history(spark, str(tmp_path)).collect())) == _periods(rows)


def test_column_drift_equals_a_plain_comparison(spark):
    rng = random.Random(3)

    def table(n, shift):
        return [(rng.choice([None, 1.0, 2.0, round(rng.gauss(shift, 1), 1)]), rng.choice(["a", "b", "", None][shift:]), None if shift else 1)
                for _ in range(n)]

    old, new = table(200, 0), table(90, 1)
    frames = [spark.createDataFrame(rows, "x double, t string, e int") for rows in (old, new)]
    kinds = [("x", "numeric"), ("t", "categorical"), ("e", "numeric")]
    got = {r["column_name"]: tuple(r)[1:] for r in column_drift(*frames, kinds).collect()}
    a, b = ([[r[i] for r in rows if r[i] is not None] for i in range(3)] for rows in (old, new))
    steps = max(abs(sum(v <= x for v in a[0]) / len(a[0]) - sum(v <= x for v in b[0]) / len(b[0])) for x in a[0] + b[0])
    apart = sum(abs(a[1].count(v) / len(a[1]) - b[1].count(v) / len(b[1])) for v in {*a[1], *b[1]}) / 2
    assert got["x"] == pytest.approx(("numeric", 1 - len(a[0]) / 200, 1 - len(b[0]) / 90, steps))
    assert got["t"] == pytest.approx(("categorical", 1 - len(a[1]) / 200, 1 - len(b[1]) / 90, apart))
    assert got["e"] == ("numeric", 0.0, 1.0, None)
    assert {tuple(r)[2:] for r in column_drift(frames[0], frames[1].limit(0), [("t", "categorical")]).collect()} == {(1 - len(a[1]) / 200, None, None)}
