"""Flow-bill messages: decoding, validation and typed bill rows.

A flow-bill message arrives with the message-queue columns ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.  Its
value is one comma line.  A message is identified by ``(topic, partition,
offset)``; redelivered copies are identical and count once.

A value is a valid bill when, decoded as UTF-8 (bad bytes become U+FFFD) and
with trailing commas removed, it splits on ``,`` into exactly 21 fields.
Fields keep their text untrimmed; an empty field stays an empty string.

Every function here is narrow (no shuffle) except the de-duplication, which
shuffles on the message key only after the rows have been cut down to the
columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "partition", "offset"]

BILL_FIELD_COUNT = 21

# Positions (0-based) of the named fields of a flow-bill line.
BILL_FIELDS = {
    "bill_no": 0,
    "bill_time": 1,
    "amount": 2,
    "account": 3,
    "counterparty": 4,
    "channel": 5,
    "currency": 6,
    "status": 7,
    "branch": 8,
    "terminal": 9,
    "operator": 10,
    "fee": 11,
    "balance": 12,
    "txn_type": 13,
    "batch_no": 14,
    "city": 15,
    "device": 16,
    "ref_bill": 17,
    "settle_day": 18,
    "memo": 19,
    "checksum": 20,
}

# The columns of a parsed bill, in order.
BILL_COLUMNS = [
    "topic", "partition", "offset", "ts", "bill_no", "bill_time", "bill_ts", "amount",
    "account", "counterparty", "channel", "currency", "status", "branch", "operator",
    "txn_type", "memo",
]

BILL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Offsets per list piece when a key's bills are collected in message order.
OFFSET_SPAN = 1_000_000


def offset_span(col: str = "offset") -> Column:
    """Range of ``OFFSET_SPAN`` offsets a message falls in; grows with the offset inside a partition."""
    return F.floor(F.col(col) / OFFSET_SPAN).cast("bigint")


def transpose_by_account(bills: DataFrame, count_name: str | None = None) -> DataFrame:
    """Per account, counterparties and amounts as aligned lists in message order.

    Pieces are collected and sorted per (account, topic, partition, offset
    range) and then concatenated, so an account holding a large share of the
    messages, even in one partition, is sorted by many tasks.
    """
    from quarry.operators.grouping import group_transpose

    return group_transpose(
        bills.withColumn("_span", offset_span()), ["account"], ["topic", "partition", "_span", "offset"],
        {"counterparties": "counterparty", "amounts": "amount"}, split=["topic", "partition", "_span"],
        count_name=count_name)


def decoded(col: str | Column) -> Column:
    """Binary as UTF-8 text, each invalid byte replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def split_line(text: Column) -> Column:
    """Trailing commas dropped, then split on every comma, empty fields kept."""
    return F.split(F.regexp_replace(text, r",+\z", ""), ",", -1)


def parse_bill_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp (session time zone, UTC for these jobs); null if it does not parse."""
    return F.try_to_timestamp(text, F.lit(BILL_TIME_FORMAT))


def as_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal reading of a text field; empty or non-numeric text gives null."""
    return text.try_cast(f"decimal({precision},{scale})")


def as_double(text: Column) -> Column:
    return text.try_cast("double")


def as_integer(text: Column, type_name: str = "bigint") -> Column:
    """Integer reading of text made of an optional sign and digits only; anything else is null."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(type_name))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message key; copies are identical, so any one stands for all."""
    return messages.dropDuplicates(MESSAGE_KEY)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per message key for rows that carry the key.

    Copies of a message are identical in every column, so removing repeated
    whole rows equals keeping one row per key.  Grouping on all columns runs
    as a hash aggregate with map-side partial de-duplication, where keeping
    the first of each string column would need a sort.
    """
    return rows.distinct()


def valid_line(text: Column, n_fields: int = BILL_FIELD_COUNT) -> Column:
    """True when ``text``, trailing commas removed, splits into exactly ``n_fields`` fields.

    One pass of a linear pattern: n-1 separators, then a non-empty last field,
    then only commas to the end.
    """
    return F.coalesce(text.rlike(r"\A[^,]*(?:,[^,]*){%d},[^,]+,*\z" % (n_fields - 2)), F.lit(False))


def with_fields(messages: DataFrame) -> DataFrame:
    """Adds ``text`` (decoded value), ``fields`` and ``n_fields`` (null for a null value)."""
    return (
        messages.withColumn("text", decoded("value"))
        .withColumn("fields", split_line(F.col("text")))
        .withColumn("n_fields", F.when(F.col("text").isNotNull(), F.size("fields")))
    )


def field(name: str) -> Column:
    return F.get(F.col("fields"), BILL_FIELDS[name])


def bills_with_fields(messages: DataFrame, extra: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Valid bills with the standard columns plus any ``extra`` named fields.

    With ``dedupe`` the result has one row per message key.  Streams pass
    ``dedupe=False`` after removing copies with a watermark of their own.
    """
    text = messages.withColumn("text", decoded("value"))
    parsed = text.where(valid_line(F.col("text"))).withColumn("fields", split_line(F.col("text")))
    cols = [
        F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp").alias("ts"),
        field("bill_no").alias("bill_no"), field("bill_time").alias("bill_time"),
        parse_bill_time(field("bill_time")).alias("bill_ts"),
    ]
    for name in BILL_COLUMNS[7:]:
        cols.append(field(name).alias(name))
    for name in extra:
        if name == "key":
            cols.append(F.col("key"))
        else:
            cols.append(field(name).alias(name))
    out = parsed.select(*cols)
    return distinct_rows(out) if dedupe else out


def parse_bills(messages: DataFrame) -> DataFrame:
    """Typed bill rows: one per distinct valid message, in the standard column order."""
    return bills_with_fields(messages).select(*BILL_COLUMNS)


def tag_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message with its decoded text, field count and validity."""
    tagged = with_fields(messages.select(*MESSAGE_KEY, "key", "value", "timestamp"))
    tagged = tagged.withColumn("valid", F.coalesce(F.col("n_fields") == BILL_FIELD_COUNT, F.lit(False)))
    return distinct_messages(tagged)


def quarantine(messages: DataFrame) -> DataFrame:
    """Invalid messages (null value, wrong field count) with their key, field count and raw value."""
    return tag_messages(messages).where(~F.col("valid")).select(*MESSAGE_KEY, "n_fields", "value")
