import datetime
from collections import Counter

import duckdb


def as_counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(tables_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def message(topic, partition, offset, value, key=None, ts=None):
    """A message-queue row; ``value`` is bytes or None."""
    ts = ts or datetime.datetime(2026, 3, 1, 12, 0, 0) + datetime.timedelta(seconds=offset)
    return (key, value, topic, partition, offset, ts, 0)


MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")


def bill_line(bill_no, account, counterparty, amount, *, bill_time="2026-03-01 10:00:00", status="OK",
              txn_type="PAY", memo="m", channel="POS", currency="CNY", operator="10001", settle="20260302"):
    fields = [bill_no, bill_time, amount, account, counterparty, channel, currency, status, "BR000001", "T1",
              operator, "0.00", "100.00", txn_type, "B1", "City", "dev", "", settle, memo, "ck"]
    return ",".join(fields).encode("utf-8")
