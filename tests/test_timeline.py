import datetime
import random
from decimal import Decimal

from quarry.operators.timeline import neighbours, rolling_sums


def _rows(seed=4):
    rnd = random.Random(seed)
    base = datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        key = rnd.choice(["hot", "hot", "hot", "a", "b"])
        # Clustered seconds across a few hours give ties, dense and empty hours.
        sec = rnd.choice([0, 59, 3599, 3600, 3601, 7300, 20000]) + rnd.randint(0, 400)
        amt = None if rnd.random() < 0.15 else Decimal(rnd.randint(-500, 500)) / 100
        rows.append((key, base + datetime.timedelta(seconds=sec), i, f"n{i}", amt))
    return rows


def test_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp, o bigint, name string, amt decimal(18,2)")
    got_n = {r.o: r for r in neighbours(df, "k", "ts", ["o"], "name").collect()}
    got_r = {r.o: r for r in rolling_sums(df, "k", "ts", ["o"], "amt", n_rows=5, range_seconds=3600).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)

    def total(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) if vals else None

    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(rs):
            n = got_n[r[2]]
            assert n.prev_value == (rs[i - 1][3] if i else None)
            assert n.next_value == (rs[i + 1][3] if i + 1 < len(rs) else None)
            assert n.gap_seconds == (int((r[1] - rs[i - 1][1]).total_seconds()) if i else None)
            assert n.first_value == rs[0][3]
            g = got_r[r[2]]
            assert g.running == total([x[4] for x in rs[: i + 1]])
            assert g.last_n == total([x[4] for x in rs[max(0, i - 4): i + 1]])
            window = [x[4] for x in rs if r[1] - datetime.timedelta(seconds=3600) <= x[1] <= r[1]]
            assert g.last_range == total(window)
