"""Places of outlets, the archive of settlement days and the paced replay, on invented rows."""

import datetime
import math
import random

from quarry.operators.places import group_into_places
from quarry.plans import archive
from quarry.streaming.replay import paced_stream
from tests.helpers import MESSAGE_SCHEMA, message


def _brute_places(points, radius):
    place = {p[0]: p[0] for p in points}
    changed = True
    while changed:
        changed = False
        for a, ax, ay in points:
            low = min(place[b] for b, bx, by in points if (ax - bx) ** 2 + (ay - by) ** 2 <= radius ** 2)
            changed |= low < place[a]
            place[a] = min(low, place[a])
    return place


def test_places_equal_brute_force(spark):
    rnd = random.Random(6)
    points = [(f"o{i:03d}", rnd.uniform(-400, 400), rnd.uniform(-400, 400)) for i in range(220)]
    points += [(f"d{i:03d}", rnd.gauss(0, 5), rnd.gauss(900, 5)) for i in range(100)]  # a dense place
    points += [(f"e{i:03d}", rnd.uniform(58, 60), 900.0) for i in range(60)]  # another beside it
    points += [(f"c{i:03d}", 2000.0 + 50 * i, -70.0) for i in range(40)]  # a chain at exactly the radius
    points += [("x1", 5000.0, 0.0), ("x2", 5050.0, math.nextafter(0.0, 1) + 1e-3), ("x3", 5000.0, 0.0)]
    odd = [("n1", None, 0.0), ("n2", float("nan"), 0.0), ("n3", 0.0, float("inf"))]
    rnd.shuffle(points)
    got = group_into_places(spark.createDataFrame(points + odd, "id string, x double, y double"), "id", ("x", "y"), 50.0).collect()
    want = _brute_places(points, 50.0)
    assert {r.id: r.place for r in got} == want and len(got) == len(points)
    assert all(r.n_points == list(want.values()).count(r.place) for r in got)
    assert group_into_places(spark.createDataFrame([], "id string, x double, y double"), "id", ("x", "y"), 50.0).count() == 0


def test_archived_days_stay_as_they_are(spark, tmp_dir):
    day = datetime.date(2026, 3, 2)

    def run(rows, now=None):
        full = [("t", 0, o, ts, f"B{o}", "AC1", "1.00", d) for o, ts, d in rows]
        archive.archive_days(spark.createDataFrame(full, archive.COLUMNS), tmp_dir, now)
        return tuple(sorted(r.offset for r in archive.read_bills(spark, f"{tmp_dir}/{name}").collect()) for name in ("archive", "late"))

    at = lambda d, h: datetime.datetime(2026, 3, d, h)
    rows = [(1, at(2, 5), day), (2, at(3, 0), day), (3, at(3, 5), datetime.date(2026, 3, 3))]
    assert run(rows, "2026-03-02 23:00:00") == ([], [])
    assert run(rows, "2026-03-03 00:00:00") == ([1], [2])
    rows += [(4, at(2, 6), day)]  # turns up after its day was archived
    assert run(rows) == ([1, 3], [2, 4])
    assert run(rows) == ([1, 3], [2, 4])


def test_replay_sends_the_set_number_each_second(spark, tmp_dir):
    rows = [message("b" if o % 2 else "a", 0, o, None if o == 3 else b"x", ts=datetime.datetime(2026, 3, 1, 0, 0, o // 9))
            for o in [*range(47), 5, 6]]
    sent = {}
    stream = paced_stream(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{tmp_dir}/ordered", per_second=10, seconds=2)
    query = stream.writeStream.foreachBatch(lambda df, n: sent.update({n: df.collect()})).option(
        "checkpointLocation", f"{tmp_dir}/checkpoint").start()
    query.processAllAvailable()
    query.stop()
    assert [len(sent[n]) for n in sorted(sent)] == [20, 20, 7]
    got = sorted((r for batch in sent.values() for r in batch), key=lambda r: r.seq)
    assert [r.seq for r in got] == list(range(47)) and all(r.send_second == r.seq // 10 for r in got)
    assert [r.offset for r in got] == sorted(range(47), key=lambda o: (o // 9, "b" if o % 2 else "a", o))


def test_replay_sends_several_batches_in_one_trigger(spark, tmp_dir):
    rows = [message("a", 0, o, b"x", ts=datetime.datetime(2026, 3, 1, 0, 0, o)) for o in range(47)]
    sent = {}
    stream = paced_stream(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{tmp_dir}/ordered", seconds=1, max_batches=3)
    query = stream.writeStream.foreachBatch(lambda df, n: sent.update({n: sorted(r.seq for r in df.collect())})).option(
        "checkpointLocation", f"{tmp_dir}/checkpoint").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sent == {0: list(range(30)), 1: list(range(30, 47))}
