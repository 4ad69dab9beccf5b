import os
from quarry.streaming.consumed import consumed_before, kafka_starting_offsets, record_batch
from quarry.streaming.ledger import offset_ledger, partition_lag, resume_from_positions
from tests.helpers import MESSAGE_SCHEMA, bill_line, message


def _write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _batch(offsets, part=0, account="AC1"):
    return [message("flow-bills", part, o, bill_line(f"FB{part}-{o}", account, f"MC{o}", f"{o}.00")) for o in offsets]


def test_consumed_ranges_are_written_in_full_now_and_then(spark, tmp_dir):
    record = f"{tmp_dir}/consumed"
    for n in (0, 99, 100, 101):
        record_batch(spark.createDataFrame(_batch([n * 200]), MESSAGE_SCHEMA), record, n)
    assert {r.block for r in consumed_before(spark, record, 102).collect()} == {0, 1, 2}
    assert {r.block for r in spark.read.parquet(f"{record}/batch_id=100").collect()} == {0, 1, 2}


def test_queue_starts_at_stored_positions(spark):
    positions = spark.createDataFrame([("a", 0, 5), ("a", 1, 7)], "topic string, partition int, next_offset bigint")
    assert kafka_starting_offsets(positions) == '{"a": {"0": 5, "1": 7}}'


def test_resume_from_positions(spark):
    msgs = spark.createDataFrame(_batch([0, 1, 2, 3]) + _batch([0, 1], part=1), MESSAGE_SCHEMA)
    pos = spark.createDataFrame([("flow-bills", 0, 2), ("flow-bills", 7, 0)], "topic string, partition int, next_offset bigint")
    got = sorted((r.partition, r.offset) for r in resume_from_positions(msgs, pos).collect())
    assert got == [(0, 2), (0, 3), (1, 0), (1, 1)]


def test_partition_lag_against_positions(spark):
    # Partition 0 has a position with a repeated offset after it, partition 1
    # none, and partition 7 a position but no messages.
    msgs = spark.createDataFrame(_batch([0, 1, 2, 3, 3, 6]) + _batch([4, 5], part=1), MESSAGE_SCHEMA)
    pos = spark.createDataFrame([("flow-bills", 0, 2), ("flow-bills", 7, 0)], "topic string, partition int, next_offset bigint")
    got = sorted((r.partition, r.end_offset, r.next_offset, r.lag_offsets, r.pending_messages)
                 for r in partition_lag(msgs, pos).collect())
    assert got == [(0, 7, 2, 5, 3), (1, 6, 4, 2, 2)]


def test_partition_lag_position_past_end(spark):
    msgs = spark.createDataFrame(_batch([0, 1]), MESSAGE_SCHEMA)
    pos = spark.createDataFrame([("flow-bills", 0, 10)], "topic string, partition int, next_offset bigint")
    r = partition_lag(msgs, pos).collect()[0]
    assert (r.end_offset, r.next_offset, r.lag_offsets, r.pending_messages) == (2, 10, 0, 0)


def test_offset_ledger_counts_distinct_offsets(spark):
    msgs = spark.createDataFrame(_batch([3, 5, 5, 9]), MESSAGE_SCHEMA)
    r = offset_ledger(msgs).collect()[0]
    assert (r.from_offset, r.until_offset, r.n_messages) == (3, 10, 3)
