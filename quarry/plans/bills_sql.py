"""Reference SQL (DuckDB dialect) for the bill reports, used by the tests.

Each constant states, over the raw ``bill_messages`` table, what the report of
the same name in ``quarry.plans.bills`` returns.  ``BILLS_CTE`` decodes and
splits the messages; the only invalid UTF-8 in the bill feed is the byte pair
FF FE, which the CTE turns into two U+FFFD characters as Spark's decoder does.
"""

BILLS_CTE = """
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value FROM bill_messages
), dec AS (
  SELECT *, decode(unhex(replace(hex(value), 'FFFE', 'EFBFBDEFBFBD'))) AS text FROM msg
), split_msg AS (
  SELECT *, string_split(regexp_replace(text, ',+$', ''), ',') AS fields FROM dec
), bills AS (
  SELECT topic, "partition", "offset", ts, key,
         fields[1] AS bill_no, fields[2] AS bill_time,
         try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') AS bill_ts,
         fields[3] AS amount, fields[4] AS account, fields[5] AS counterparty,
         fields[6] AS channel, fields[7] AS currency, fields[8] AS status, fields[9] AS branch,
         fields[11] AS operator, fields[12] AS fee, fields[13] AS balance, fields[14] AS txn_type,
         fields[19] AS settle_day, fields[20] AS memo,
         TRY_CAST(fields[3] AS DECIMAL(18,2)) AS amt
  FROM split_msg WHERE value IS NOT NULL AND len(fields) = 21
)
"""

BILL_PARSE_RECORDS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", ts, bill_no, bill_time, bill_ts, amount, account, counterparty,
       channel, currency, status, branch, operator, txn_type, memo FROM bills
"""

ACCOUNT_DAILY_TOTALS_SQL = BILLS_CTE + """
SELECT account, CAST(bill_ts AS DATE) AS day, count(*) AS n_bills,
       CAST(sum(amt) AS DECIMAL(20,2)) AS total, count(*) FILTER (WHERE txn_type = 'REFUND') AS n_refunds
FROM bills WHERE bill_ts IS NOT NULL GROUP BY 1, 2
"""

BILL_OVERALL_TOTALS_SQL = BILLS_CTE + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM bill_messages)) AS n_messages,
       count(*) AS n_bills, CAST(sum(amt) AS DECIMAL(22,2)) AS total,
       min(bill_ts) AS first_bill, max(bill_ts) AS last_bill,
       count(DISTINCT account) AS n_accounts, count(DISTINCT counterparty) AS n_counterparties
FROM bills
"""

ACCOUNT_COUNTERPARTY_PAIRS_SQL = BILLS_CTE + "SELECT DISTINCT account, counterparty FROM bills"

BUSY_ACCOUNTS_SQL = BILLS_CTE + """
SELECT account, count(*) AS n_bills, count(DISTINCT counterparty) AS n_counterparties
FROM bills GROUP BY account HAVING count(*) > 100
"""

CURRENCY_CHANNEL_ROLLUP_SQL = BILLS_CTE + """
SELECT CASE grouping(currency, channel) WHEN 0 THEN 'both' WHEN 1 THEN 'currency' WHEN 2 THEN 'channel'
            ELSE 'total' END AS level,
       currency, channel, count(*) AS n_bills, CAST(sum(amt) AS DECIMAL(22,2)) AS total
FROM bills GROUP BY CUBE (currency, channel)
"""

STATUS_TYPE_SETS_SQL = BILLS_CTE + """
SELECT CASE grouping(status, txn_type) WHEN 1 THEN 'status' WHEN 2 THEN 'txn_type' ELSE 'both' END AS "set",
       status, txn_type, count(*) AS n_bills
FROM bills GROUP BY GROUPING SETS ((status), (txn_type), (status, txn_type))
"""

ACCOUNT_FIRST_LAST_BILL_SQL = BILLS_CTE + """
SELECT account,
       arg_min(bill_no, (ts, topic, "partition", "offset")) AS first_bill_no,
       arg_max(bill_no, (ts, topic, "partition", "offset")) AS last_bill_no,
       arg_max(memo, (ts, topic, "partition", "offset")) FILTER (WHERE memo <> '') AS last_memo
FROM bills GROUP BY account
"""

ACCOUNT_DAILY_RANK_SQL = BILLS_CTE + """
, t AS (
  SELECT account, CAST(bill_ts AS DATE) AS day, CAST(sum(amt) AS DECIMAL(20,2)) AS total
  FROM bills WHERE bill_ts IS NOT NULL GROUP BY 1, 2
)
SELECT day, account, total,
       rank() OVER (PARTITION BY day ORDER BY total DESC) AS rnk,
       dense_rank() OVER (PARTITION BY day ORDER BY total DESC) AS dense,
       row_number() OVER (PARTITION BY day ORDER BY total DESC, account) AS row_no,
       ntile(4) OVER (PARTITION BY day ORDER BY total DESC, account) AS quartile,
       percent_rank() OVER (PARTITION BY day ORDER BY total DESC) AS pct
FROM t WHERE total IS NOT NULL
"""

ACCOUNT_BILL_GAPS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", account,
       lag(bill_no) OVER w AS prev_bill_no, lead(bill_no) OVER w AS next_bill_no,
       epoch(bill_ts) - epoch(lag(bill_ts) OVER w) AS gap_seconds,
       first_value(bill_no) OVER w AS first_bill_no
FROM bills WHERE bill_ts IS NOT NULL
WINDOW w AS (PARTITION BY account ORDER BY bill_ts, topic, "partition", "offset")
"""

ACCOUNT_ROLLING_SUMS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", account,
       CAST(sum(amt) OVER (PARTITION BY account ORDER BY bill_ts, topic, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running,
       CAST(sum(amt) OVER (PARTITION BY account ORDER BY bill_ts, topic, "partition", "offset"
                           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last5,
       CAST(sum(amt) OVER (PARTITION BY account ORDER BY epoch(bill_ts)
                           RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS last_hour
FROM bills WHERE bill_ts IS NOT NULL
"""

ACCOUNT_STATUS_FLAGS_SQL = BILLS_CTE + """
, f AS (
  SELECT account, bit_or(CASE status WHEN 'OK' THEN 1 WHEN 'PENDING' THEN 2 WHEN 'REVERSED' THEN 4
                                     WHEN 'FAILED' THEN 8 ELSE 0 END) AS flags
  FROM bills GROUP BY account
)
SELECT account, flags, (flags & 12) <> 0 AS has_problem, (~flags) & 15 AS missing FROM f
"""

ACCOUNTS_BY_HALF_MONTH_SQL = BILLS_CTE + """
, a AS (SELECT DISTINCT account FROM bills WHERE bill_ts < TIMESTAMP '2026-03-16 00:00:00'),
  b AS (SELECT DISTINCT account FROM bills WHERE bill_ts >= TIMESTAMP '2026-03-16 00:00:00')
SELECT account, 'both' AS "set" FROM (SELECT account FROM a INTERSECT SELECT account FROM b)
UNION ALL SELECT account, 'first_only' FROM (SELECT account FROM a EXCEPT SELECT account FROM b)
UNION ALL SELECT account, 'second_only' FROM (SELECT account FROM b EXCEPT SELECT account FROM a)
"""

BILL_LITERAL_TAGS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset",
       bill_ts >= TIMESTAMP '2026-03-15 12:00:00' AS after_cutoff,
       CAST(bill_ts AS DATE) = DATE '2026-03-31' AS same_day_as_close,
       amt > 2500.50 AS big,
       coalesce(key[1:2] = '\\x46\\x42'::BLOB, false) AS key_prefix,
       CAST(NULL AS VARCHAR) AS note
FROM bills
"""

BILL_CALENDAR_SQL = BILLS_CTE + """
SELECT strftime(bill_ts, '%a') AS weekday, hour(bill_ts) AS hour, count(*) AS n_bills,
       count(DISTINCT CAST(bill_ts AS DATE)) AS days_active
FROM bills WHERE bill_ts IS NOT NULL GROUP BY 1, 2
"""

AMOUNT_MAGNITUDES_SQL = BILLS_CTE + """
, a AS (SELECT TRY_CAST(amount AS DOUBLE) AS a FROM bills)
SELECT CAST(floor(log10(abs(a))) AS INTEGER) AS magnitude, count(*) AS n_bills, avg(abs(a)) AS mean_abs,
       sqrt(avg(a * a)) AS rms, round(max(abs(a)), 2) AS max_abs
FROM a WHERE a IS NOT NULL AND a <> 0 GROUP BY 1
"""

BILL_SIZE_CLASS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset",
       CASE WHEN amt IS NULL THEN 'unknown' WHEN amt < 0 THEN 'refund' WHEN amt < 100 THEN 'small'
            WHEN amt < 1000 THEN 'medium' ELSE 'large' END AS size_class,
       CASE txn_type WHEN 'PAY' THEN 'payment' WHEN 'REFUND' THEN 'refund' WHEN 'TRANSFER' THEN 'transfer'
            ELSE 'other' END AS kind
FROM bills
"""

BILL_NET_AMOUNTS_SQL = BILLS_CTE + """
, n AS (
  SELECT topic, "partition", "offset", amt AS amount, TRY_CAST(fee AS DECIMAL(18,2)) AS fee,
         TRY_CAST(balance AS DECIMAL(18,2)) AS balance FROM bills
)
SELECT topic, "partition", "offset", amount, fee, CAST(amount - fee AS DECIMAL(19,2)) AS net,
       CASE WHEN balance <> 0 THEN CAST(round(CAST(amount AS DECIMAL(38,20)) / balance, 6) AS DECIMAL(24,6)) END AS share
FROM n
"""

BILL_FILTER_RULES_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", status, currency, amt AS amount FROM bills
WHERE status <> 'OK' OR (amt BETWEEN 1000 AND 5000 AND currency IN ('USD', 'EUR'))
"""

MEMO_PATTERN_FILTER_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", memo FROM bills
WHERE contains(memo, 'refund') OR regexp_matches(memo, '^[0-9]')
"""

BILLS_BOTH_TOPICS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", bill_no, account FROM bills WHERE topic = 'flow-bills'
UNION ALL
SELECT topic, "partition", "offset", bill_no, account FROM bills WHERE topic = 'flow-bills-adj'
"""

CHANNEL_CURRENCY_GRID_SQL = BILLS_CTE + """
SELECT c.channel, k.currency, count(b.account) AS n_bills
FROM (SELECT DISTINCT channel FROM bills) c CROSS JOIN (SELECT DISTINCT currency FROM bills) k
LEFT JOIN bills b ON b.channel = c.channel AND b.currency = k.currency
GROUP BY 1, 2
"""

BILL_AMOUNT_BANDS_SQL = BILLS_CTE + """
, bands(band, lower, upper) AS (
  VALUES ('refund', -1e9, 0), ('small', 0, 100), ('medium', 100, 1000), ('large', 1000, 1e9)
)
SELECT band, count(amt) AS n_bills, CAST(sum(amt) AS DECIMAL(20,2)) AS total_amount
FROM bands LEFT JOIN bills ON amt >= lower AND amt < upper
GROUP BY band
"""

BILL_BRANCH_LOCATIONS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", branch, x2, y2
FROM bills JOIN (SELECT id2 AS branch, x2, y2 FROM ref_points) r USING (branch)
"""

CHANNEL_LOOKUP_VALUES_SQL = BILLS_CTE + """
, lookup(code, label) AS (
  VALUES ('POS', 'card present'), ('ATM', 'cash machine'), ('WEB', 'online'), ('APP', 'mobile'),
         ('WIRE', 'bank wire')
)
SELECT channel, label, count(*) AS n_bills FROM bills LEFT JOIN lookup ON channel = code GROUP BY 1, 2
"""

HEAVY_ACCOUNTS_SQL = BILLS_CTE + """
, per AS (
  SELECT account, count(*) AS n_bills, CAST(sum(amt) AS DECIMAL(20,2)) AS total FROM bills
  WHERE amt IS NOT NULL GROUP BY account
)
SELECT account, n_bills, total, CAST((SELECT avg(total) FROM per) AS DECIMAL(24,6)) AS mean_total
FROM per WHERE total > 2 * (SELECT CAST(avg(total) AS DECIMAL(24,6)) FROM per)
"""

LARGEST_BILLS_SQL = BILLS_CTE + """
SELECT row_number() OVER (ORDER BY amt DESC NULLS LAST, topic, "partition", "offset") AS pos,
       topic, "partition", "offset", amt AS amount
FROM bills ORDER BY pos LIMIT 20
"""

TOP_COUNTERPARTIES_SQL = BILLS_CTE + """
, c AS (SELECT account, counterparty, count(*) AS n_bills FROM bills GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY n_bills DESC, counterparty) AS pos FROM c)
SELECT account, pos, counterparty, n_bills FROM r WHERE pos <= 3
"""

KTH_SMALLEST_AMOUNT_SQL = BILLS_CTE + """
, a AS (SELECT amt FROM bills WHERE amt IS NOT NULL)
SELECT 1000 AS k, (SELECT count(*) FROM a) AS n,
       (SELECT amt FROM a ORDER BY amt LIMIT 1 OFFSET 999) AS value
"""

BILL_GROUP_TRANSPOSE_SQL = BILLS_CTE + """
SELECT account, count(*) AS n_bills,
       list(counterparty ORDER BY topic, "partition", "offset") AS counterparties,
       list(amount ORDER BY topic, "partition", "offset") AS amounts
FROM bills GROUP BY account
"""

BILL_OFFSET_LEDGER_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS n_messages
FROM bill_messages GROUP BY 1, 2
"""

ACCOUNT_DISTINCT_APPROX_SQL = BILLS_CTE + """
SELECT CAST(bill_ts AS DATE) AS day, count(DISTINCT account) AS accounts,
       count(DISTINCT counterparty) AS counterparties
FROM bills WHERE bill_ts IS NOT NULL GROUP BY 1
"""

CHANNEL_NORMALISE_SQL = BILLS_CTE + """
, c AS (
  SELECT topic, "partition", "offset", account, upper(trim(channel, ' ')) AS channel_clean,
         regexp_replace(regexp_replace(memo, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '[ \\t\\r\\n]+', ' ', 'g') AS memo_clean
  FROM bills
)
SELECT topic, "partition", "offset", channel_clean, memo_clean,
       regexp_extract(memo_clean, '^[^ ]*', 0) AS memo_head, length(memo_clean) AS memo_len,
       concat_ws(':', account, channel_clean) AS tag
FROM c
"""

MEMO_WORDS_SQL = BILLS_CTE + """
, w AS (
  SELECT topic, "partition", "offset",
         list_filter(regexp_split_to_array(memo, '[ \\t\\r\\n]+'), lambda x: x <> '') AS words FROM bills
)
SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
FROM w, range(1, len(words) + 1) AS r(i)
UNION ALL
SELECT topic, "partition", "offset", NULL, NULL FROM w WHERE len(words) = 0
"""

LATE_SETTLEMENTS_SQL = BILLS_CTE + """
, s AS (
  SELECT topic, "partition", "offset", bill_ts, CAST(try_strptime(settle_day, '%Y%m%d') AS DATE) AS settle_date,
         ts - bill_ts AS lag
  FROM bills WHERE bill_ts IS NOT NULL
)
SELECT * FROM s WHERE settle_date > CAST(bill_ts AS DATE) + 1 OR lag > INTERVAL 1 HOUR
"""

BILL_JSON_LINES_KEYS_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", account AS account_back FROM bills
"""

MESSAGES_CTE = """
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM bill_messages
), dec AS (
  SELECT *, decode(unhex(replace(hex(value), 'FFFE', 'EFBFBDEFBFBD'))) AS text,
         decode(unhex(replace(hex(key), 'FFFE', 'EFBFBDEFBFBD'))) AS key_text FROM msg
), tagged AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN len(string_split(regexp_replace(text, ',+$', ''), ',')) END AS n_fields
  FROM dec
)
"""

BILL_SPLIT_VALID_REJECTS_SQL = MESSAGES_CTE + """
SELECT topic, "partition", "offset", CASE WHEN n_fields = 21 THEN 'bills' ELSE 'rejects' END AS target,
       CAST(n_fields AS INTEGER) AS n_fields
FROM tagged
"""

BILL_STREAM_ECHO_SQL = MESSAGES_CTE + """
SELECT topic, "partition", "offset", key_text, text AS value_text FROM tagged
"""

BILL_FIELD_ARRAYS_SQL = MESSAGES_CTE + """
, f AS (SELECT topic, "partition", "offset", string_split(text, ',') AS fields FROM tagged WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", fields, CAST(len(fields) AS INTEGER) AS n_fields,
       list_contains(fields, '') AS has_empty,
       MAP {'bill_no': fields[1], 'account': fields[4], 'amount': fields[3]} AS named
FROM f
"""

BILL_STATUS_OVERWRITE_SQL = BILLS_CTE + """
SELECT status, count(*) FILTER (WHERE status NOT IN ('REVERSED', 'FAILED') OR amount <> '') AS n_rows
FROM bills GROUP BY status
HAVING count(*) FILTER (WHERE status NOT IN ('REVERSED', 'FAILED') OR amount <> '') > 0
"""

BILL_TABLE_APPEND_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", bill_no, amount, nullif(settle_day, '') AS settle_day FROM bills
"""

BILL_STREAM_FILE_SINK_SQL = BILLS_CTE + """
SELECT topic, "partition", "offset", bill_no, amount, account, counterparty, status,
       nullif(settle_day, '') AS settle_day
FROM bills
"""

BILL_HOURLY_EVENT_COUNTS_SQL = BILLS_CTE + """
SELECT account, date_trunc('hour', bill_ts) AS hour, count(*) AS n_bills, CAST(sum(amt) AS DECIMAL(20,2)) AS total_amount
FROM bills WHERE bill_ts IS NOT NULL GROUP BY 1, 2
"""

BILL_CHANNEL_LIVE_COUNTS_SQL = BILLS_CTE + """
SELECT channel, count(*) AS n_bills, CAST(sum(amt) AS DECIMAL(20,2)) AS total_amount FROM bills GROUP BY channel
"""

REFUND_MATCH_SQL = BILLS_CTE + """
, originals AS (
  SELECT b.*, row_number() OVER (PARTITION BY bill_no ORDER BY ts, topic, "partition", "offset") AS nth
  FROM bills b WHERE txn_type <> 'REFUND'
), refunds AS (SELECT b.*, m.fields[18] AS original_no FROM bills b JOIN split_msg m USING (topic, "partition", "offset") WHERE txn_type = 'REFUND')
SELECT r.topic, r."partition", r."offset", r.original_no, o.topic, o."partition", o."offset",
       r.account = o.account, r.currency = o.currency, abs(r.amt) > abs(o.amt)
FROM refunds r LEFT JOIN originals o ON o.bill_no = r.original_no AND o.nth = 1 AND r.original_no <> ''
"""
