import datetime

import duckdb
import pytest

from quarry.plans import models
from quarry.streaming.late_commits import LATE_COMMIT_TAIL_SQL, deliver_due
from quarry.streaming.model_tail import changelog_rows, latest_names, tail_model_table
from tests.helpers import as_counter

T0 = datetime.datetime(2026, 3, 1)
SCHEMA = "id bigint, name string, creatTime timestamp, modifyTime timestamp"


def _write(spark, path, first, end):
    rows = [(i * 3, None if i % 7 == 0 else f"m-{i % 5}", T0 + datetime.timedelta(hours=i % 4 if i < 20 else 0), None)
            for i in range(first, end)]
    # Ids lie across files and in no order within them.
    spark.createDataFrame(rows[::-1], SCHEMA).repartition(3).write.mode("append").parquet(path)


def _batches(stream, checkpoint, fail_at=None):
    seen = {}

    def keep(df, n):
        if n == fail_at:
            raise RuntimeError("made up for the test")
        seen[n] = sorted(r.id for r in df.select("id").collect())

    query = stream.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return seen


def test_changelog_of_shared_triggers_matches_batch_form(spark, tmp_dir):
    path = f"{tmp_dir}/model_rows.parquet"
    _write(spark, path, 0, 60)
    changelog = tail_model_table(spark, path, f"{tmp_dir}/tail", max_rows=4, max_batches=6)
    assert spark.read.parquet(changelog).select("trigger_no").distinct().count() == 3
    assert as_counter(changelog_rows(spark, changelog).collect()) == as_counter(
        models.model_changelog_sink(spark, str(tmp_dir), max_rows=4).collect())


def test_names_of_a_late_row_join_their_group_across_triggers(spark, tmp_dir):
    path, late = f"{tmp_dir}/rows", T0 - datetime.timedelta(days=1)
    rows = [(i, f"m-{i}", late if i in (0, 5, 11) else T0, None) for i in range(12)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    changelog = tail_model_table(spark, path, f"{tmp_dir}/tail", max_rows=2, max_batches=3)
    assert {r.creatTime: r.names for r in latest_names(spark, changelog).collect()} == {
        late: "[m-0, m-5, m-11]", T0: f"[{', '.join(f'm-{i}' for i in range(12) if i not in (0, 5, 11))}]"}


def test_tail_of_a_growing_table_matches_batch_form(spark, tmp_dir):
    path, out = f"{tmp_dir}/rows", f"{tmp_dir}/tail"
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    # A stream that starts on an empty table spends its first batch on it.
    assert latest_names(spark, tail_model_table(spark, path, out, max_rows=4)).count() == 0
    for first, end, batches in ((1, 11, 3), (11, 26, 7)):
        _write(spark, path, first, end)
        changelog = tail_model_table(spark, path, out, max_rows=4)
        got = {r.creatTime: r.names for r in latest_names(spark, changelog).collect()}
        assert got == {r.creatTime: r.names for r in models.names_text_by_time(spark.read.parquet(path)).collect()}
        assert {r.batch_no for r in changelog_rows(spark, changelog).where("batch_no > 0").collect()} == set(range(1, batches + 1))


def test_late_commits_are_delivered_once_over_restarts(spark, data_dir, tmp_dir):
    source = f"{data_dir}/sf0.001/commit_rows.parquet"
    rows = spark.read.parquet(source)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW commit_rows AS SELECT * FROM read_parquet('{source}')")
    want = as_counter(con.execute(LATE_COMMIT_TAIL_SQL).fetchall())
    assert any(row[-1] for row in want)
    for until in ("2026-03-05 00:00:00", "2026-03-05 00:10:00", "2026-03-20 10:00:00", None, None):
        deliver_due(rows, tmp_dir, until)
    assert as_counter(spark.read.parquet(f"{tmp_dir}/rows").drop("run").collect()) == want
