"""Deliveries to the point service, and refunds matched over restarts."""

import datetime

import pytest
from quarry.streaming.refunds import refund_match_job
from tests.helpers import MESSAGE_SCHEMA, message


def _bill(number, kind, amount, refers=""):
    fields = [number, "2026-03-01 10:00:00", amount, "AC1", "MC1", "POS", "CNY", "OK", "BR1", "T1", "1", "0.00", "1.00",
              kind, "B1", "City", "dev", refers, "20260302", "m", "ck"]
    return ",".join(fields).encode()


def test_refund_may_arrive_runs_before_its_bill(spark, tmp_dir):
    def arrive(name, rows):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_dir}/bill_messages.parquet/{name}")
        return {r.offset: r for r in refund_match_job(spark, tmp_dir, out_dir=f"{tmp_dir}/out").collect()}

    first = arrive("a", [message("t", 0, 5, _bill("R1", "REFUND", "-9.00", "B1")),
                         message("t", 0, 6, _bill("R2", "REFUND", "-1.00", ""))])
    assert first[5].original_offset is None and first[5].exceeds is None and len(first) == 2
    early = datetime.datetime(2026, 1, 1)
    second = arrive("b", [message("t", 0, 1, _bill("B1", "PAY", "8.00"), ts=early), message("t", 0, 7, _bill("B1", "PAY", "9.50")),
                          message("t", 0, 5, _bill("R1", "REFUND", "-9.00", "B1"))])
    assert len(second) == 2 and second[5].original_offset == 1 and second[5].exceeds and second[5].same_account
    assert second[6].original_offset is None and second[6].original_no == ""
