"""Batch reports over flow-bill messages.

Every job reads ``bill_messages`` from a tables folder, keeps the valid,
de-duplicated bills (see ``quarry.sources.bills``) and computes one report.
Amounts are read from their text as ``DECIMAL(18,2)``; text that is empty or
not a number gives null and is skipped by sums.  Times are UTC.

Aggregations group with map-side partial aggregation, so an account holding a
large share of the bills does not pile up before the shuffle.  Joins against
small dimension tables are left to adaptive execution, which broadcasts a side
once its measured size is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.order_stats import kth_smallest
from quarry.operators.positions import dense_positions, hash_bucket, quantile_bucket
from quarry.operators.timeline import neighbours, rolling_sums
from quarry.session import cut_lineage, scratch_path, set_aside, use_utc
from quarry.sources import bills as B
from quarry.sources.tables import load, spread

def _amount() -> Column:
    """The bill amount as ``DECIMAL(18,2)``, null when empty or not a number."""
    return B.as_decimal(F.col("amount"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw bill messages, spread over the cores when the files give fewer scan tasks."""
    use_utc(spark)
    return spread(load(spark, tables_dir, "bill_messages"))


def bills(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (),
          only: tuple[str, ...] | None = None) -> DataFrame:
    """Valid bills, copies removed.  With ``only`` the rows carry just those columns and the message key."""
    if only is None:
        return B.bills_with_fields(messages(spark, tables_dir), extra)
    rows = B.bills_with_fields(messages(spark, tables_dir), extra, dedupe=False)
    return B.distinct_rows(rows.select(*B.MESSAGE_KEY, *(c for c in only if c not in B.MESSAGE_KEY)))


def _key_cols() -> list[Column]:
    return [F.col(c) for c in B.MESSAGE_KEY]


# --- parsing ---------------------------------------------------------------

def bill_parse_records(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed bill rows, one per distinct valid message; invalid messages go to ``rejects_path``."""
    use_utc(spark)
    set_aside(bill_rejects(spark, tables_dir), "bill_rejects", rejects_path)
    return B.parse_bills(messages(spark, tables_dir))


def bill_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined messages: key, field count and raw value of every invalid message."""
    return B.quarantine(messages(spark, tables_dir))


def bill_field_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's raw fields (trailing empty fields kept) as an array and a lookup map."""
    df = B.distinct_messages(messages(spark, tables_dir).where(F.col("value").isNotNull()))
    fields = F.split(B.decoded("value"), ",", -1)
    out = df.select(*_key_cols(), fields.alias("fields"))
    return out.select(
        *_key_cols(), "fields",
        F.size("fields").alias("n_fields"),
        F.array_contains("fields", "").alias("has_empty"),
        F.create_map(
            F.lit("bill_no"), F.get(F.col("fields"), 0),
            F.lit("account"), F.get(F.col("fields"), 3),
            F.lit("amount"), F.get(F.col("fields"), 2),
        ).alias("named"),
    )


# --- totals and groups -----------------------------------------------------

def daily_totals(b: DataFrame) -> DataFrame:
    return (
        b.where(F.col("bill_ts").isNotNull())
        .groupBy("account", F.to_date("bill_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_bills"),
            F.sum(_amount()).cast("decimal(20,2)").alias("total"),
            F.count_if(F.col("txn_type") == "REFUND").alias("n_refunds"),
        )
    )


def account_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day of bill time: bill count, decimal total and refund count."""
    return daily_totals(bills(spark, tables_dir, only=("account", "bill_ts", "amount", "txn_type")))


def bill_overall_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of stream-wide figures, from a single pass over the distinct messages."""
    tagged = B.tag_messages(messages(spark, tables_dir))
    valid = F.col("valid")
    f = B.field
    return tagged.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(valid).alias("n_bills"),
        F.sum(F.when(valid, B.as_decimal(f("amount")))).cast("decimal(22,2)").alias("total"),
        F.min(F.when(valid, B.parse_bill_time(f("bill_time")))).alias("first_bill"),
        F.max(F.when(valid, B.parse_bill_time(f("bill_time")))).alias("last_bill"),
        F.count_distinct(F.when(valid, f("account"))).alias("n_accounts"),
        F.count_distinct(F.when(valid, f("counterparty"))).alias("n_counterparties"),
    )


def account_counterparty_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (account, counterparty) pairs, exact text."""
    return bills(spark, tables_dir, only=("account", "counterparty")).select("account", "counterparty").distinct()


def busy_accounts(spark: SparkSession, tables_dir: str, min_bills: int = 100) -> DataFrame:
    """Accounts with more than ``min_bills`` bills (a HAVING filter), with distinct counterparties."""
    return (
        bills(spark, tables_dir, only=("account", "counterparty")).groupBy("account")
        .agg(F.count(F.lit(1)).alias("n_bills"), F.count_distinct("counterparty").alias("n_counterparties"))
        .where(F.col("n_bills") > min_bills)
    )


def currency_channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube over (currency, channel); ``level`` names the grouping of each row."""
    cube = bills(spark, tables_dir, only=("currency", "channel", "amount")).cube("currency", "channel").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_bills"),
        F.sum(_amount()).cast("decimal(22,2)").alias("total"),
    )
    level = (F.when(F.col("_gid") == 0, "both").when(F.col("_gid") == 1, "currency")
             .when(F.col("_gid") == 2, "channel").otherwise("total"))
    return cube.select(level.alias("level"), "currency", "channel", "n_bills", "total")


def status_type_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill counts for the grouping sets (status), (txn_type) and (status, txn_type)."""
    b = bills(spark, tables_dir, only=("status", "txn_type"))
    sets = b.groupingSets([["status"], ["txn_type"], ["status", "txn_type"]], "status", "txn_type").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_bills")
    )
    name = F.when(F.col("_gid") == 1, "status").when(F.col("_gid") == 2, "txn_type").otherwise("both")
    return sets.select(name.alias("set"), "status", "txn_type", "n_bills")


def account_first_last_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last bill of each account in arrival order, and its last non-empty memo."""
    b = bills(spark, tables_dir, only=("account", "ts", "bill_no", "memo"))
    arrival = F.struct("ts", "topic", "partition", "offset")
    has_memo = F.col("memo") != ""
    return b.groupBy("account").agg(
        F.min_by("bill_no", arrival).alias("first_bill_no"),
        F.max_by("bill_no", arrival).alias("last_bill_no"),
        F.max_by(F.when(has_memo, F.col("memo")), F.when(has_memo, arrival)).alias("last_memo"),
    )


def account_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked within each day by total: rank, dense rank, row number, quartile and percent rank.

    Accounts are ranked inside ranges of totals and moved up by the sizes of the
    higher ranges of the day, so no task sorts a whole day.
    """
    t = cut_lineage(daily_totals(bills(spark, tables_dir, only=("account", "bill_ts", "amount", "txn_type"))).where(
        F.col("total").isNotNull()))
    t = t.withColumn("_range", quantile_bucket(t, "total"))
    higher = Window.partitionBy("day").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    day_starts = t.groupBy("day", "_range").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("total").alias("_d")).select(
        "day", "_range", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_d").over(higher), F.lit(0)).alias("_totals"), F.sum("_n").over(Window.partitionBy("day")).alias("n"))
    by_total = Window.partitionBy("day", "_range").orderBy(F.desc("total"))
    by_row = Window.partitionBy("day", "_range").orderBy(F.desc("total"), "account")
    ranked = t.join(day_starts, ["day", "_range"]).select(
        "day", "account", "total", (F.col("_rows") + F.rank().over(by_total)).cast("int").alias("rnk"),
        (F.col("_totals") + F.dense_rank().over(by_total)).cast("int").alias("dense"),
        (F.col("_rows") + F.row_number().over(by_row)).cast("int").alias("row_no"), "n")
    # The first n % 4 quarters have one row more than the others.
    quartile = F.expr("""if(row_no <= n % 4 * (n div 4 + 1), (row_no - 1) div (n div 4 + 1),
                            n % 4 + (row_no - 1 - n % 4 * (n div 4 + 1)) div greatest(n div 4, 1)) + 1""")
    pct = F.when(F.col("n") > 1, (F.col("rnk") - 1) / (F.col("n") - 1)).otherwise(0.0)
    return ranked.select("day", "account", "total", "rnk", "dense", "row_no", quartile.cast("int").alias("quartile"),
                         pct.alias("pct"))


def _timed_bills(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (),
                 only: tuple[str, ...] | None = None) -> DataFrame:
    return bills(spark, tables_dir, extra, only).where(F.col("bill_ts").isNotNull())


def account_bill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous and next bill of the same account in bill-time order, and the gap to the previous one.

    Windows run per (account, hour) and are stitched across hours, so an
    account holding a large share of the bills is spread over its hours.
    """
    b = _timed_bills(spark, tables_dir, only=("account", "bill_ts", "bill_no"))
    n = neighbours(b, "account", "bill_ts", ["topic", "partition", "offset"], "bill_no")
    return n.select(*_key_cols(), "account", F.col("prev_value").alias("prev_bill_no"),
                    F.col("next_value").alias("next_bill_no"), "gap_seconds", F.col("first_value").alias("first_bill_no"))


def account_rolling_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running, five-bill and one-hour sums of each account's amounts in bill-time order.

    Windows run per (account, hour); the running total and the five-bill sum
    take what they need from earlier hours through per-hour summaries, and the
    one-hour sum sees the previous hour's bills copied in as context.
    """
    b = _timed_bills(spark, tables_dir, only=("account", "bill_ts", "amount")).select(*_key_cols(), "account", "bill_ts", _amount().alias("amt"))
    r = rolling_sums(b, "account", "bill_ts", ["topic", "partition", "offset"], "amt", n_rows=5, range_seconds=3600)
    return r.select(*_key_cols(), "account", F.col("running").cast("decimal(22,2)").alias("running"),
                    F.col("last_n").cast("decimal(22,2)").alias("last5"),
                    F.col("last_range").cast("decimal(22,2)").alias("last_hour"))


def account_status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bit mask of the statuses each account has seen (OK 1, PENDING 2, REVERSED 4, FAILED 8)."""
    status_bits = {"OK": 1, "PENDING": 2, "REVERSED": 4, "FAILED": 8}
    bit = F.lit(0)
    for name, value in reversed(list(status_bits.items())):
        bit = F.when(F.col("status") == name, F.lit(value)).otherwise(bit)
    flags = bills(spark, tables_dir, only=("account", "status")).groupBy("account").agg(F.bit_or(bit).alias("flags"))
    return flags.select(
        "account", "flags",
        (F.col("flags").bitwiseAND(12) != 0).alias("has_problem"),
        F.bitwise_not("flags").bitwiseAND(15).alias("missing"),
    )


def accounts_by_half_month(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """Accounts billed before / on-or-after the cutoff: both halves (INTERSECT) or one only (EXCEPT)."""
    first = F.col("bill_ts") < F.lit(cutoff).cast("timestamp")
    halves = _timed_bills(spark, tables_dir, only=("account", "bill_ts")).groupBy("account").agg(
        F.bool_or(first).alias("first"), F.bool_or(~first).alias("second"))
    return halves.select("account", F.when(F.col("first") & F.col("second"), "both").when(
        F.col("first"), "first_only").otherwise("second_only").alias("set"))


# --- expressions -------------------------------------------------------------

def bill_literal_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparisons against typed literals: timestamp, date, decimal, bytes and a typed null."""
    b = bills(spark, tables_dir, extra=("key",))
    return b.select(
        *_key_cols(),
        (F.col("bill_ts") >= F.expr("TIMESTAMP '2026-03-15 12:00:00'")).alias("after_cutoff"),
        (F.to_date("bill_ts") == F.expr("DATE '2026-03-31'")).alias("same_day_as_close"),
        (_amount() > F.expr("2500.50BD")).alias("big"),
        F.coalesce(F.substring("key", 1, 2) == F.expr("X'4642'"), F.lit(False)).alias("key_prefix"),
        F.lit(None).cast("string").alias("note"),
    )


def channel_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed upper-case channel, white-space-collapsed memo, its first word and length, and a tag."""
    b = bills(spark, tables_dir, only=("channel", "memo", "account"))
    memo_clean = F.regexp_replace(F.regexp_replace("memo", r"^[ \t\r\n]+|[ \t\r\n]+$", ""), r"[ \t\r\n]+", " ")
    channel_clean = F.upper(F.btrim("channel", F.lit(" ")))
    return b.select(
        *_key_cols(),
        channel_clean.alias("channel_clean"),
        memo_clean.alias("memo_clean"),
        F.regexp_extract(memo_clean, r"^[^ ]*", 0).alias("memo_head"),
        F.char_length(memo_clean).alias("memo_len"),
        F.concat_ws(":", "account", channel_clean).alias("tag"),
    )


def bill_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills by weekday and hour of bill time, with the number of distinct dates per slot."""
    b = _timed_bills(spark, tables_dir, only=("bill_ts",))
    return b.groupBy(F.date_format("bill_ts", "EEE").alias("weekday"), F.hour("bill_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_bills"), F.count_distinct(F.to_date("bill_ts")).alias("days_active")
    )


def amount_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of amounts by order of magnitude with mean, RMS and maximum of the absolute value."""
    a = B.as_double(F.col("amount"))
    b = bills(spark, tables_dir, only=("amount",)).select(a.alias("a")).where(F.col("a").isNotNull() & (F.col("a") != 0))
    return b.groupBy(F.floor(F.log10(F.abs("a"))).cast("int").alias("magnitude")).agg(
        F.count(F.lit(1)).alias("n_bills"),
        F.avg(F.abs("a")).alias("mean_abs"),
        F.sqrt(F.avg(F.col("a") * F.col("a"))).alias("rms"),
        F.round(F.max(F.abs("a")), 2).alias("max_abs"),
    )


def bill_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bill as a JSON object, with one field read back by JSON path."""
    b = bills(spark, tables_dir, only=("bill_no", "account", "amount", "memo"))
    js = F.to_json(F.struct("bill_no", "account", "amount", "memo"))
    return b.select(*_key_cols(), js.alias("json")).withColumn(
        "account_back", F.get_json_object("json", "$.account")
    )


def bill_net_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net amount after fee, and the amount's share of the balance after the bill."""
    b = bills(spark, tables_dir, extra=("fee", "balance"), only=("amount", "fee", "balance"))
    amount, fee, balance = _amount(), B.as_decimal(F.col("fee")), B.as_decimal(F.col("balance"))
    share = F.when(balance != 0, F.round(F.try_divide(amount, balance), 6))
    return b.select(
        *_key_cols(), amount.alias("amount"), fee.alias("fee"),
        (amount - fee).cast("decimal(19,2)").alias("net"),
        share.cast("decimal(24,6)").alias("share"),
    )


def bill_size_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size class of the amount and kind of the transaction type, by simple CASE rules."""
    b = bills(spark, tables_dir, only=("amount", "txn_type"))
    a = _amount()
    size = (F.when(a.isNull(), "unknown").when(a < 0, "refund").when(a < 100, "small")
            .when(a < 1000, "medium").otherwise("large"))
    kind = (F.when(F.col("txn_type") == "PAY", "payment").when(F.col("txn_type") == "REFUND", "refund")
            .when(F.col("txn_type") == "TRANSFER", "transfer").otherwise("other"))
    return b.select(*_key_cols(), size.alias("size_class"), kind.alias("kind"))


def late_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills settled over a day after their bill time, or arriving over an hour after it."""
    b = _timed_bills(spark, tables_dir, extra=("settle_day",), only=("ts", "bill_ts", "settle_day"))
    b = (b.withColumn("settle_date", F.try_to_date(F.col("settle_day"), "yyyyMMdd"))
         .withColumn("lag", F.col("ts") - F.col("bill_ts")))
    late = (F.col("settle_date") > F.date_add(F.to_date("bill_ts"), 1)) | (F.col("lag") > F.expr("INTERVAL '1' HOUR"))
    return b.where(F.coalesce(late, F.lit(False))).select(*_key_cols(), "bill_ts", "settle_date", "lag")


def bill_filter_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills needing review: status not OK, or 1000..5000 in USD or EUR."""
    b = bills(spark, tables_dir, only=("status", "currency", "amount")).withColumn("amount", _amount())
    keep = (F.col("status") != "OK") | (
        F.col("amount").between(1000, 5000) & F.col("currency").isin("USD", "EUR")
    )
    return b.where(F.coalesce(keep, F.lit(False))).select(*_key_cols(), "status", "currency", "amount")


def memo_pattern_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills whose memo contains 'refund' (case-sensitive) or starts with an ASCII digit."""
    b = bills(spark, tables_dir, only=("memo",))
    keep = F.col("memo").contains("refund") | F.col("memo").rlike("^[0-9]")
    return b.where(keep).select(*_key_cols(), "memo")


def memo_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per memo word with its position; a memo without words gives one row of nulls."""
    b = bills(spark, tables_dir, only=("memo",))
    words = F.filter(F.split("memo", r"[ \t\r\n]+", -1), lambda w: w != "")
    return b.select(*_key_cols(), F.posexplode_outer(words).alias("pos", "word"))


def bill_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample: a bill is kept when a seeded hash of its key falls below the fraction.

    The hash depends only on the seed and the message key, so the sample does
    not change with partitioning or file layout.
    """
    b = bills(spark, tables_dir, only=())
    u = (F.xxhash64(F.lit(seed), "topic", "partition", "offset").bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return b.where(u < F.lit(fraction)).select(*_key_cols())


# --- relational -----------------------------------------------------------

def bills_both_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills of the main topic stacked on those of the adjustment topic (UNION ALL)."""
    b = bills(spark, tables_dir, only=("bill_no", "account"))
    return b.where(F.col("topic") == "flow-bills").union(b.where(F.col("topic") == "flow-bills-adj"))


def channel_currency_grid(spark: SparkSession, tables_dir: str, max_currencies: int = 100_000) -> DataFrame:
    """Bill counts for every (channel, currency) pair of the observed values, zero where none.

    The grid is the product of the distinct channels and distinct currencies;
    the currency list is broadcast only after its size is checked.
    """
    b = bills(spark, tables_dir, only=("channel", "currency"))
    counts = b.groupBy("channel", "currency").agg(F.count(F.lit(1)).alias("n_bills"))
    channels = counts.select("channel").distinct()
    currencies = counts.select("currency").distinct()
    n_cur = currencies.count()
    right = F.broadcast(currencies) if n_cur <= max_currencies else currencies
    grid = channels.crossJoin(right)
    return grid.join(counts, ["channel", "currency"], "left").select(
        "channel", "currency", F.coalesce("n_bills", F.lit(0)).cast("bigint").alias("n_bills")
    )


# Price bands (name, lower bound inclusive, upper bound exclusive).
AMOUNT_BANDS = [
    ("refund", -1e9, 0.0),
    ("small", 0.0, 100.0),
    ("medium", 100.0, 1000.0),
    ("large", 1000.0, 1e9),
]


def bill_amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills placed in price bands by a range join condition; empty bands show zero."""
    b = bills(spark, tables_dir, only=("amount",)).select(_amount().alias("amount")).where(F.col("amount").isNotNull())
    bands = spark.createDataFrame(AMOUNT_BANDS, "band string, lower double, upper double").select(
        "band", F.col("lower").cast("decimal(20,2)").alias("lower"), F.col("upper").cast("decimal(20,2)").alias("upper")
    )
    cond = (F.col("amount") >= F.col("lower")) & (F.col("amount") < F.col("upper"))
    matched = b.join(F.broadcast(bands), cond).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_bills"), F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    )
    return bands.select("band").join(matched, "band", "left").select(
        "band", F.coalesce("n_bills", F.lit(0)).cast("bigint").alias("n_bills"), "total_amount"
    )


def bill_branch_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills joined to branch coordinates on the shared column ``branch`` (JOIN ... USING)."""
    b = bills(spark, tables_dir, only=("branch",))
    ref = load(spark, tables_dir, "ref_points").select(F.col("id2").alias("branch"), "x2", "y2")
    return b.join(ref, ["branch"], "inner").select(*_key_cols(), "branch", "x2", "y2")


# Channel code lookup (code, label); codes match exactly.
CHANNEL_LABELS = [
    ("POS", "card present"),
    ("ATM", "cash machine"),
    ("WEB", "online"),
    ("APP", "mobile"),
    ("WIRE", "bank wire"),
]


def channel_lookup_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill counts per channel, labelled from an inline VALUES lookup (null when no code matches)."""
    counts = bills(spark, tables_dir, only=("channel",)).groupBy("channel").agg(F.count(F.lit(1)).alias("n_bills"))
    lookup = spark.createDataFrame(CHANNEL_LABELS, "channel string, label string")
    return counts.join(F.broadcast(lookup), "channel", "left").select("channel", "label", "n_bills")


def heavy_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose total exceeds twice the mean account total (a scalar subquery)."""
    b = bills(spark, tables_dir, only=("account", "amount")).withColumn("amt", _amount()).where(F.col("amt").isNotNull())
    per = b.groupBy("account").agg(F.count(F.lit(1)).alias("n_bills"), F.sum("amt").cast("decimal(20,2)").alias("total"))
    mean = per.agg(F.avg("total").cast("decimal(24,6)").alias("mean_total"))
    return per.join(F.broadcast(mean), how="inner").where(F.col("total") > 2 * F.col("mean_total")).select(
        "account", "n_bills", "total", "mean_total"
    )


# --- order -----------------------------------------------------------------

def largest_bills(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Top ``n`` bills by amount, unparsable amounts last; a per-partition top-n then a merge."""
    b = bills(spark, tables_dir, only=("amount",)).select(*_key_cols(), _amount().alias("amount"))
    order = [F.col("amount").desc_nulls_last(), F.col("topic"), F.col("partition"), F.col("offset")]
    top = b.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"), *_key_cols(), "amount")


def top_counterparties(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each account's ``k`` most frequent counterparties; the rank filter becomes a group limit."""
    counts = bills(spark, tables_dir, only=("account", "counterparty")).groupBy("account", "counterparty").agg(F.count(F.lit(1)).alias("n_bills"))
    w = Window.partitionBy("account").orderBy(F.col("n_bills").desc(), F.col("counterparty"))
    return counts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k).select(
        "account", "pos", "counterparty", "n_bills"
    )


def kth_smallest_amount(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The exact k-th smallest parsable amount, duplicates counted, by histogram narrowing."""
    b = bills(spark, tables_dir, only=("amount",)).select(_amount().alias("amount"))
    n, value = kth_smallest(b, "amount", k)
    return spark.createDataFrame([(k, n, value)], "k bigint, n bigint, value decimal(18,2)")


def shuffle_bills(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A seeded random permutation: order by a hash of seed and key, positions from hash buckets."""
    b = bills(spark, tables_dir, only=())
    b = b.withColumn("_h", F.xxhash64(F.lit(seed), "topic", "partition", "offset"))
    order = [F.col("_h"), F.col("topic"), F.col("partition"), F.col("offset")]
    return dense_positions(b, order, hash_bucket(F.col("_h"))).select(*_key_cols(), "pos")


def bill_export_sorted(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write bills sorted by account and arrival within each output file (no global sort), then read back.

    Rows are range-partitioned on (account, topic, partition, offset), so each
    file holds a contiguous key range and a dominant account spreads over
    several files, then sorted inside each partition only (SORT BY).
    ``file_pos`` is the row's place in its file.
    """
    out_path = out_path or scratch_path(spark, "bill_export_sorted")
    b = bills(spark, tables_dir, only=("account",))
    order = ["account", "topic", "partition", "offset"]
    b.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(out_path)
    back = spark.read.parquet(out_path).withColumn("_file", F.input_file_name())
    # Each file was written in this order, so a row's rank in it is its place in the file.
    w = Window.partitionBy("_file").orderBy("account", "topic", "partition", "offset")
    return back.select(*_key_cols(), "account", (F.row_number().over(w) - 1).cast("bigint").alias("file_pos"))


# --- grouping ----------------------------------------------------------------

def bill_group_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, counterparties and amounts as aligned lists in message order."""
    return B.transpose_by_account(bills(spark, tables_dir, only=("account", "counterparty", "amount")), count_name="n_bills").select(
        "account", "n_bills", "counterparties", "amounts")


def bill_offset_ledger(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Per topic and partition: first offset, next offset to read, and distinct messages, as saved to ``path``."""
    from quarry.streaming.ledger import offset_ledger, save_ledger

    path = path or scratch_path(spark, "offset_ledger")
    save_ledger(spark, offset_ledger(messages(spark, tables_dir)), path)
    return spark.read.parquet(path)


# --- approximate -------------------------------------------------------------

def account_distinct_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts and counterparties per UTC day (HyperLogLog++, mergeable)."""
    b = _timed_bills(spark, tables_dir, only=("account", "counterparty", "bill_ts"))
    return b.groupBy(F.to_date("bill_ts").alias("day")).agg(
        F.approx_count_distinct("account", rsd).alias("accounts"),
        F.approx_count_distinct("counterparty", rsd).alias("counterparties"),
    )


def amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of amounts per currency (rank error at most n / accuracy)."""
    b = bills(spark, tables_dir, only=("currency", "amount")).withColumn("amt", _amount()).where(F.col("amt").isNotNull())
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.99], accuracy)
    return b.groupBy("currency").agg(F.count(F.lit(1)).alias("n_bills"), q.alias("_q")).select(
        "currency", "n_bills", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )
