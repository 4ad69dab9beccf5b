from pyspark.sql import functions as F

from quarry.functions.registered import register
from quarry.operators.grouping import group_transpose
from quarry.plans import bills as P
from quarry.plans import bills_sql
from quarry.sources import bills as B
from tests.helpers import MESSAGE_SCHEMA, as_counter, bill_line, duck, message


def _messages(spark):
    good = bill_line("FB1", "AC1", "MC1", "12.50")
    rows = [
        message("flow-bills", 0, 0, good),
        message("flow-bills", 0, 0, good),                       # redelivered copy
        message("flow-bills", 0, 1, bill_line("FB2", "AC1", "", "")),  # empty counterparty and amount
        message("flow-bills", 0, 2, None),                       # tombstone
        message("flow-bills", 0, 3, b"heartbeat"),
        message("flow-bills", 1, 0, bill_line("FB3", "AC2", "MC2", "5.00") + b","),  # stray trailing comma
        message("flow-bills", 1, 1, b",".join([b"x"] * 20)),    # lost field
        message("flow-bills", 1, 2, b",".join([b"x"] * 22)),    # comma in memo
        message("flow-bills", 1, 3, bill_line("FB4", "AC2", "MC3", "7.00").replace(b"7.00", b"7.\xff\xfe00")),
        message("flow-bills", 1, 4, bill_line("FB5", "AC1", "MC1", "1.00")[:-2]),  # empty 21st field
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_parse_keeps_only_21_field_lines_once(spark):
    bills = B.parse_bills(_messages(spark))
    got = {(r.partition, r.offset): r for r in bills.collect()}
    assert sorted(got) == [(0, 0), (0, 1), (1, 0), (1, 3)]
    assert got[(0, 1)].counterparty == "" and got[(0, 1)].amount == ""
    assert got[(1, 0)].account == "AC2"
    assert got[(1, 3)].amount == "7.\ufffd\ufffd00"
    assert got[(0, 0)].bill_ts is not None


def test_quarantine_holds_every_other_message(spark):
    rej = B.quarantine(_messages(spark)).collect()
    assert sorted((r.partition, r.offset, r.n_fields) for r in rej) == [
        (0, 2, None), (0, 3, 1), (1, 1, 20), (1, 2, 22), (1, 4, 20)]


def test_group_transpose_keeps_lists_aligned(spark):
    bills = B.bills_with_fields(_messages(spark))
    out = group_transpose(bills, ["account"], ["topic", "partition", "offset"],
                          {"counterparties": "counterparty", "amounts": "amount"}, split=["topic", "partition"],
                          count_name="n_bills")
    got = {r.account: r for r in out.collect()}
    assert got["AC1"].counterparties == ["MC1", ""] and got["AC1"].amounts == ["12.50", ""]
    assert got["AC1"].n_bills == 2


def test_reports_match_reference_sql(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    for job, sql in [
        (P.account_daily_totals, bills_sql.ACCOUNT_DAILY_TOTALS_SQL),
        (P.bill_group_transpose, bills_sql.BILL_GROUP_TRANSPOSE_SQL),
        (P.account_rolling_sums, bills_sql.ACCOUNT_ROLLING_SUMS_SQL),
        (P.largest_bills, bills_sql.LARGEST_BILLS_SQL),
        (P.kth_smallest_amount, bills_sql.KTH_SMALLEST_AMOUNT_SQL.replace("1000", "100").replace("999", "99")),
    ]:
        if job is P.kth_smallest_amount:
            got = job(spark, d, k=100).collect()
        else:
            got = job(spark, d).collect()
        assert as_counter(got) == as_counter(duck(d, sql, ["bill_messages"])), job.__name__


def test_reports_handle_odd_rows(spark, data_dir):
    d = data_dir.rstrip("/") + "/odd"
    got = P.bill_overall_totals(spark, d).collect()
    want = duck(d, bills_sql.BILL_OVERALL_TOTALS_SQL, ["bill_messages"])
    assert as_counter(got) == as_counter(want)


def test_shuffle_positions_are_a_permutation(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    a = P.shuffle_bills(spark, d, seed=7)
    b = P.shuffle_bills(spark, d, seed=7)
    n = P.bill_parse_records(spark, d).count()
    pos = sorted(r.pos for r in a.collect())
    assert pos == list(range(n))
    assert as_counter(a.collect()) == as_counter(b.collect())
    c = P.shuffle_bills(spark, d, seed=8)
    assert as_counter(c.collect()) != as_counter(a.collect())


def test_sample_is_repeatable_and_within_bounds(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    n = P.bill_parse_records(spark, d).count()
    s1 = P.bill_sample(spark, d, seed=3).collect()
    s2 = P.bill_sample(spark, d, seed=3).collect()
    assert s1 == s2 or as_counter(s1) == as_counter(s2)
    assert abs(len(s1) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1


def test_export_sorted_inside_each_file(spark, data_dir, tmp_dir):
    out = f"{tmp_dir}/export"
    rows = P.bill_export_sorted(spark, f"{data_dir}/sf0.001", out_path=out)
    n = P.bill_parse_records(spark, f"{data_dir}/sf0.001").count()
    assert rows.count() == n
    # Read each file in physical order and check the order law.
    import glob

    import pyarrow.parquet as pq

    for f in glob.glob(f"{out}/*.parquet"):
        t = pq.read_table(f).to_pylist()
        keys = [(r["account"], r["topic"], r["partition"], r["offset"]) for r in t]
        assert keys == sorted(keys)


def test_amount_parsing(spark):
    df = spark.createDataFrame([("12.50",), ("",), ("4x",), ("-3",)], "a string")
    got = [r[0] for r in df.select(B.as_decimal(F.col("a"))).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, None, None, -3.0]


def test_squares_of_many_groups_are_summed_in_one_call(spark):
    register(spark)
    rows = [(1, "3"), (1, "4.0"), (1, "n/a"), (2, ""), (2, None), (3, "1e2"), (4, None)]
    got = spark.createDataFrame(rows, "k int, v string").groupBy("k").agg(F.expr("sum_squares(collect_list(v))")).collect()
    assert dict(map(tuple, got)) == {1: 25.0, 2: None, 3: 10000.0, 4: None}
