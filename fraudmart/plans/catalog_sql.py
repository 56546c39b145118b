"""Reference SQL for the named queries, run with DuckDB over the raw tables
registered as views under their table names.

Each constant states what one query of :mod:`fraudmart.plans.catalog` returns,
written as plainly as SQL allows and, where it helps, by another route (diffs by
joining consecutive snapshots, versions read off the diff). The test suite
runs both and compares the rows.
"""

from __future__ import annotations

_TS = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"
_ENTRY = r"'^\d{1,2}\.\d{1,2}\.\d{4}$'"
_AMOUNT = r"'^[+-]?(\d+(\.\d*)?|\.\d+)$'"
_NAME = r"'^(.*)(\d{8})\.(txt|xlsx)$'"

# Building blocks shared by the queries (a WITH list without the WITH).
_FILES = rf"""
discovered AS (
  SELECT file_path, file_name, size_bytes, modified_at, header FROM landing_files
  WHERE suffix(file_name, '.txt') OR suffix(file_name, '.xlsx')
),
named_raw AS (
  SELECT *, regexp_matches(file_name, {_NAME}) AS m,
         regexp_extract(file_name, {_NAME}, 1) AS txt,
         regexp_extract(file_name, {_NAME}, 2) AS digits
  FROM discovered
),
named AS (
  SELECT file_path, file_name, size_bytes, modified_at, header,
         CASE WHEN m THEN CASE WHEN right(txt, 1) = '_' THEN substr(txt, 1, length(txt) - 1) ELSE txt END END AS category,
         CASE WHEN m THEN CAST(try_strptime(digits, '%d%m%Y') AS DATE) END AS file_date
  FROM named_raw
),
expected(category, cols) AS (
  VALUES ('transactions', ['transaction_id', 'transaction_date', 'amount', 'card_num', 'oper_type', 'oper_result', 'terminal']),
         ('terminals', ['terminal_id', 'terminal_type', 'terminal_city', 'terminal_address']),
         ('passport_blacklist', ['date', 'passport'])
),
headers AS (
  SELECT n.file_path, n.category,
         list_sort(list_distinct(list_filter(e.cols, lambda x: NOT list_contains(coalesce(n.header, []::VARCHAR[]), x)))) AS missing,
         list_sort(list_distinct(list_filter(coalesce(n.header, []::VARCHAR[]), lambda x: NOT list_contains(e.cols, x)))) AS unexpected
  FROM named n JOIN expected e USING (category)
),
bad_rows AS (
  SELECT DISTINCT file_path, 'terminals' AS category FROM terminal_snapshots
  WHERE terminal_id IS NULL OR regexp_matches(terminal_id, '^\s*$')
  UNION
  SELECT DISTINCT file_path, 'passport_blacklist' FROM blacklist_snapshots
  WHERE passport IS NULL OR regexp_matches(passport, '^\s*$')
     OR entry_date IS NULL OR NOT regexp_matches(entry_date, {_ENTRY})
     OR try_strptime(entry_date, '%d.%m.%Y') IS NULL
),
checked AS (
  SELECT n.*,
    CASE WHEN n.category IS NULL THEN 'bad_name'
         WHEN n.file_date IS NULL THEN 'bad_date'
         WHEN n.category NOT IN ('transactions', 'terminals', 'passport_blacklist') THEN 'unknown_category'
         WHEN coalesce(n.size_bytes, 0) = 0 OR n.header IS NULL THEN 'empty'
         WHEN len(h.missing) > 0 OR len(h.unexpected) > 0 THEN 'bad_header'
         WHEN b.file_path IS NOT NULL THEN 'bad_rows'
    END AS reason
  FROM named n
  LEFT JOIN headers h USING (file_path)
  LEFT JOIN bad_rows b ON b.file_path = n.file_path AND b.category = n.category
),
accepted AS (SELECT * FROM checked WHERE reason IS NULL)
"""

_TX = rf"""
tx_rows AS (
  SELECT f.*, a.modified_at, a.file_date FROM txn_feed f JOIN accepted a USING (file_path)
  WHERE a.category = 'transactions'
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(transaction_date, {_TS}) THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_matches(trim(replace(amount, ',', '.')), {_AMOUNT})
         THEN TRY_CAST(trim(replace(amount, ',', '.')) AS DECIMAL(18,2)) END AS amt
  FROM tx_rows
),
valid AS (
  SELECT * FROM typed
  WHERE transaction_id IS NOT NULL AND NOT regexp_matches(transaction_id, '^\s*$') AND ts IS NOT NULL
),
kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY modified_at, file_path, row_no) = 1
),
tx AS (
  SELECT transaction_id AS trans_id, ts AS trans_date, CAST(ts AS DATE) AS trans_day, card_num, oper_type,
         oper_result, terminal, amt
  FROM kept
)
"""

_TERMINALS = r"""
term_files AS (
  SELECT file_path, file_date AS snapshot_date FROM accepted WHERE category = 'terminals'
  QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY modified_at DESC, file_path DESC) = 1
),
term_first AS (
  SELECT f.snapshot_date, t.terminal_id, t.terminal_type, t.terminal_city, t.terminal_address, t.row_no
  FROM terminal_snapshots t JOIN term_files f USING (file_path)
  QUALIFY row_number() OVER (PARTITION BY f.snapshot_date, t.terminal_id ORDER BY t.row_no) = 1
),
term_seq AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM term_files
),
term_cur AS (SELECT t.* FROM term_first t),
term_prev AS (
  SELECT t.*, s.snapshot_date AS next_date FROM term_first t JOIN term_seq s ON s.prev_date = t.snapshot_date
),
term_diff AS (
  SELECT coalesce(c.snapshot_date, p.next_date) AS snapshot_date,
         coalesce(c.terminal_id, p.terminal_id) AS terminal_id,
         CASE WHEN p.terminal_id IS NULL THEN 'INS'
              WHEN c.terminal_id IS NULL THEN 'DEL'
              WHEN c.terminal_type IS DISTINCT FROM p.terminal_type
                OR c.terminal_city IS DISTINCT FROM p.terminal_city
                OR c.terminal_address IS DISTINCT FROM p.terminal_address THEN 'UP'
              ELSE 'SAME' END AS op,
         CASE WHEN c.terminal_id IS NULL THEN p.terminal_type ELSE c.terminal_type END AS terminal_type,
         CASE WHEN c.terminal_id IS NULL THEN p.terminal_city ELSE c.terminal_city END AS terminal_city,
         CASE WHEN c.terminal_id IS NULL THEN p.terminal_address ELSE c.terminal_address END AS terminal_address
  FROM term_cur c FULL OUTER JOIN term_prev p ON c.snapshot_date = p.next_date AND c.terminal_id = p.terminal_id
),
term_events AS (
  SELECT *, lead(snapshot_date) OVER w AS end_date, lead(op) OVER w AS end_op
  FROM term_diff WHERE op <> 'SAME'
  WINDOW w AS (PARTITION BY terminal_id ORDER BY snapshot_date)
),
term_hist AS (
  SELECT terminal_id, terminal_type, terminal_city, terminal_address,
         CAST(snapshot_date AS TIMESTAMP) AS effective_from,
         coalesce(CAST(end_date AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59') AS effective_to,
         coalesce(end_op = 'DEL', false) AS deleted_flg
  FROM term_events WHERE op IN ('INS', 'UP')
)
"""

_BLACKLIST = rf"""
bl_files AS (
  SELECT file_path, file_date AS snapshot_date FROM accepted WHERE category = 'passport_blacklist'
  QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY modified_at DESC, file_path DESC) = 1
),
bl_clean AS (
  SELECT file_path, row_no,
         CASE WHEN regexp_matches(entry_date, {_ENTRY}) THEN CAST(try_strptime(entry_date, '%d.%m.%Y') AS DATE) END AS received_dt,
         replace(passport, ' ', '') AS passport_num
  FROM blacklist_snapshots
),
bl_cutoff AS (
  SELECT f.file_path, f.snapshot_date, date_trunc('month', max(c.received_dt)) AS cutoff
  FROM bl_files f LEFT JOIN bl_clean c USING (file_path) GROUP BY ALL
),
bl_first AS (
  SELECT k.snapshot_date, c.passport_num, c.received_dt, c.row_no
  FROM bl_clean c JOIN bl_cutoff k USING (file_path)
  WHERE c.received_dt >= k.cutoff
  QUALIFY row_number() OVER (PARTITION BY k.snapshot_date, c.passport_num ORDER BY c.row_no) = 1
),
bl_seq AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM bl_files
),
bl_prev AS (
  SELECT b.*, s.snapshot_date AS next_date FROM bl_first b JOIN bl_seq s ON s.prev_date = b.snapshot_date
),
bl_diff AS (
  SELECT coalesce(c.snapshot_date, p.next_date) AS snapshot_date,
         coalesce(c.passport_num, p.passport_num) AS passport_num,
         CASE WHEN p.passport_num IS NULL THEN 'INS'
              WHEN c.passport_num IS NULL THEN 'DEL'
              WHEN c.received_dt IS DISTINCT FROM p.received_dt THEN 'UP'
              ELSE 'SAME' END AS op,
         CASE WHEN c.passport_num IS NULL THEN p.received_dt ELSE c.received_dt END AS received_dt
  FROM bl_first c FULL OUTER JOIN bl_prev p ON c.snapshot_date = p.next_date AND c.passport_num = p.passport_num
),
bl_events AS (
  SELECT *, lead(snapshot_date) OVER w AS end_date, lead(op) OVER w AS end_op
  FROM bl_diff WHERE op <> 'SAME'
  WINDOW w AS (PARTITION BY passport_num ORDER BY snapshot_date)
),
bl_hist AS (
  SELECT passport_num, received_dt,
         CAST(snapshot_date AS TIMESTAMP) AS effective_from,
         coalesce(CAST(end_date AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59') AS effective_to,
         coalesce(end_op = 'DEL', false) AS deleted_flg
  FROM bl_events WHERE op IN ('INS', 'UP')
)
"""

_OWNERS = r"""
owners AS (
  SELECT c.card_num, c.account, a.valid_to AS account_valid_to, h.client_id, h.passport_num,
         replace(h.passport_num, ' ', '') AS passport_key, h.passport_valid_to,
         coalesce(h.last_name, '') || ' ' || coalesce(h.first_name, '') || ' ' || coalesce(h.patronymic, '') AS fio,
         h.phone
  FROM (SELECT DISTINCT * FROM cards) c
  JOIN accounts a ON a.account = c.account
  JOIN holders h ON h.client_id = a.client
),
owned AS (SELECT t.*, o.* EXCLUDE (card_num) FROM tx t JOIN owners o USING (card_num)),
located AS (
  SELECT t.*, h.terminal_type, h.terminal_city FROM tx t JOIN term_hist h
    ON h.terminal_id = t.terminal
   AND h.effective_from <= CAST(t.trans_day AS TIMESTAMP) AND CAST(t.trans_day AS TIMESTAMP) < h.effective_to
),
status AS (
  SELECT o.*, EXISTS (
    SELECT 1 FROM bl_hist b
    WHERE b.passport_num = o.passport_key
      AND b.effective_from <= o.trans_date AND o.trans_date < b.effective_to
      AND b.received_dt BETWEEN date_trunc('month', o.trans_date) AND o.trans_day
  ) AS blocked
  FROM owned o
)
"""


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip().rstrip(",") for b in blocks) + "\n"


_ALL = (_FILES, _TX, _TERMINALS, _BLACKLIST, _OWNERS)


def _hop(keys: str) -> str:
    return rf"""
hop_seq AS (
  SELECT l.*, lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
  FROM {{src}} l WINDOW w AS (PARTITION BY {keys} ORDER BY trans_date, trans_id)
),
hops AS (
  SELECT * FROM hop_seq
  WHERE prev_city IS NOT NULL AND terminal_city IS NOT NULL AND prev_city <> terminal_city
    AND trans_date <= prev_date + INTERVAL 1 HOUR
)
"""


def _probe(keys: str, length: int = 3, src: str = "tx") -> str:
    n = length - 1
    lags = ",\n         ".join(
        f"lag(amt, {i}) OVER w AS amt{i}, lag(oper_result, {i}) OVER w AS r{i}, lag(trans_date, {i}) OVER w AS d{i}"
        for i in range(1, n + 1)
    )
    conds = " AND ".join(f"r{i} = 'REJECT'" for i in range(1, n + 1))
    chain = " AND ".join(["amt1 > amt"] + [f"amt{i + 1} > amt{i}" for i in range(1, n)])
    return rf"""
probe_seq AS (
  SELECT t.*, {lags}
  FROM {src} t WHERE oper_result IN ('SUCCESS', 'REJECT')
  WINDOW w AS (PARTITION BY {keys} ORDER BY trans_date, trans_id)
),
probes AS (
  SELECT * FROM probe_seq
  WHERE oper_result = 'SUCCESS' AND {conds} AND {chain} AND trans_date <= d{n} + INTERVAL 20 MINUTE
)
"""


_HITS = "SELECT trans_id, trans_date AS event_dt, client_id, passport_num AS passport FROM "

DISCOVER_FILES_SQL = _with(_FILES) + "SELECT file_path, file_name, size_bytes, modified_at FROM discovered"
PARSE_FILE_NAME_SQL = _with(_FILES) + "SELECT file_path, file_name, category, file_date FROM named"
VALIDATE_HEADERS_SQL = _with(_FILES) + (
    "SELECT file_path, category, missing, unexpected, (len(missing) = 0 AND len(unexpected) = 0) AS is_valid FROM headers"
)
QUARANTINE_FILES_SQL = _with(_FILES) + "SELECT file_path, file_name, reason FROM checked WHERE reason IS NOT NULL"
UNPROCESSED_FILES_SQL = _with(_FILES) + (
    "SELECT file_path, file_name FROM discovered WHERE file_name NOT IN "
    "(SELECT file_name FROM accepted WHERE modified_at < TIMESTAMP '2024-04-01 00:00:00')"
)
READY_DAYS_SQL = _with(_FILES) + (
    "SELECT file_date, count(DISTINCT category) AS categories, count(DISTINCT category) = 3 AS ready "
    "FROM accepted GROUP BY file_date"
)
PARSE_AMOUNT_SQL = rf"""
SELECT file_path, row_no, amount,
  CASE WHEN regexp_matches(trim(replace(amount, ',', '.')), {_AMOUNT})
       THEN TRY_CAST(trim(replace(amount, ',', '.')) AS DECIMAL(18,2)) END AS amt
FROM txn_feed
"""
CLEAN_TRANSACTIONS_SQL = rf"""
SELECT file_path, row_no, transaction_id AS trans_id,
  CASE WHEN regexp_matches(transaction_date, {_TS}) THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS trans_date,
  CASE WHEN regexp_matches(trim(replace(amount, ',', '.')), {_AMOUNT})
       THEN TRY_CAST(trim(replace(amount, ',', '.')) AS DECIMAL(18,2)) END AS amt,
  card_num, oper_type, oper_result, terminal
FROM txn_feed
"""
CHECK_TRANSACTION_ROWS_SQL = _with(_FILES, _TX) + r"""
SELECT file_path, row_no, transaction_id,
  list_filter([CASE WHEN transaction_id IS NULL OR regexp_matches(transaction_id, '^\s*$') THEN 'trans_id_missing' END,
               CASE WHEN ts IS NULL THEN 'trans_date_invalid' END], lambda x: x IS NOT NULL) AS violations
FROM typed
WHERE transaction_id IS NULL OR regexp_matches(transaction_id, '^\s*$') OR ts IS NULL
"""
LOADED_TRANSACTIONS_SQL = _with(_FILES, _TX) + "SELECT * FROM tx"
APPEND_NEW_TRANSACTIONS_SQL = _with(_FILES, _TX) + r"""
SELECT * FROM tx WHERE trans_id NOT IN (
  SELECT transaction_id FROM valid WHERE modified_at < TIMESTAMP '2024-04-01 00:00:00' AND transaction_id IS NOT NULL
)
"""
DAILY_LOAD_SUMMARY_SQL = _with(_FILES, _TX) + r"""
SELECT a.file_path, count(r.row_no) AS rows_read,
  count(r.row_no) FILTER (WHERE r.transaction_id IS NULL OR regexp_matches(r.transaction_id, '^\s*$') OR r.ts IS NULL) AS rows_rejected,
  count(k.row_no) AS rows_loaded,
  count(r.row_no) - count(r.row_no) FILTER (WHERE r.transaction_id IS NULL OR regexp_matches(r.transaction_id, '^\s*$') OR r.ts IS NULL)
    - count(k.row_no) AS rows_repeated
FROM accepted a
LEFT JOIN typed r ON r.file_path = a.file_path
LEFT JOIN kept k ON k.file_path = r.file_path AND k.row_no = r.row_no
WHERE a.category = 'transactions'
GROUP BY a.file_path
"""
LATE_TRANSACTIONS_SQL = _with(_FILES, _TX) + r"""
SELECT transaction_id AS trans_id, CAST(ts AS DATE) AS trans_day, file_path, file_date,
       CAST(file_date - CAST(ts AS DATE) AS INTEGER) AS days_late
FROM kept WHERE file_date > CAST(ts AS DATE)
"""
DUPLICATE_TRANSACTIONS_SQL = _with(_FILES, _TX) + r"""
SELECT transaction_id AS trans_id, count(*) AS copies, count(DISTINCT file_path) AS files,
  count(DISTINCT [transaction_date, amount, card_num, oper_type, oper_result, terminal]) > 1 AS conflicting
FROM valid GROUP BY transaction_id HAVING count(*) >= 2
"""
TRANSACTIONS_FOR_DAY_SQL = _with(_FILES, _TX) + "SELECT * FROM tx WHERE trans_day = DATE '2024-03-28'"

SNAPSHOT_FIRST_ROWS_SQL = _with(_FILES) + r"""
SELECT t.file_path, a.file_date AS snapshot_date, t.terminal_id, t.terminal_type, t.terminal_city, t.terminal_address, t.row_no
FROM terminal_snapshots t JOIN accepted a USING (file_path) WHERE a.category = 'terminals'
QUALIFY row_number() OVER (PARTITION BY t.file_path, t.terminal_id ORDER BY t.row_no) = 1
"""
SNAPSHOT_DIFF_TERMINALS_SQL = _with(_FILES, _TERMINALS) + "SELECT snapshot_date, terminal_id, op FROM term_diff"
TERMINAL_HISTORY_SQL = _with(_FILES, _TERMINALS) + "SELECT * FROM term_hist"
CURRENT_TERMINALS_SQL = _with(_FILES, _TERMINALS) + r"""
SELECT t.terminal_id, t.terminal_type, t.terminal_city, t.terminal_address,
  (SELECT max(snapshot_date) FROM term_diff d WHERE d.terminal_id = t.terminal_id AND d.op = 'INS') AS create_dt,
  (SELECT max(snapshot_date) FROM term_diff d WHERE d.terminal_id = t.terminal_id AND d.op IN ('INS', 'UP')) AS update_dt
FROM term_first t WHERE t.snapshot_date = (SELECT max(snapshot_date) FROM term_files)
"""
TERMINAL_CHANGE_LOG_SQL = _with(_FILES, _TERMINALS) + r"""
SELECT terminal_id, terminal_type, terminal_city, terminal_address, op AS operation_type, snapshot_date,
       TIMESTAMP '2024-04-11 06:30:00' AS changed_at
FROM term_diff WHERE op <> 'SAME'
"""
TERMINAL_STATE_AS_OF_SQL = _with(_FILES, _TERMINALS) + r"""
SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM term_first
WHERE snapshot_date = (SELECT max(snapshot_date) FROM term_files WHERE snapshot_date <= DATE '2024-04-03')
"""
TERMINAL_CITY_MOVES_SQL = _with(_FILES, _TERMINALS) + r"""
SELECT terminal_id, CAST(effective_from AS DATE) AS moved_on, old_city, new_city FROM (
  SELECT terminal_id, effective_from, terminal_city AS new_city,
         lag(terminal_city) OVER w AS old_city, lag(effective_to) OVER w AS prev_to, lag(deleted_flg) OVER w AS prev_del
  FROM term_hist WINDOW w AS (PARTITION BY terminal_id ORDER BY effective_from)
) WHERE prev_to = effective_from AND NOT prev_del AND old_city IS DISTINCT FROM new_city
"""
LOAD_STATS_SQL = _with(_FILES, _TERMINALS, _BLACKLIST) + r"""
SELECT a.file_path, a.category, a.file_date AS snapshot_date,
  (SELECT count(*) FROM terminal_snapshots t WHERE t.file_path = a.file_path)
    + (SELECT count(*) FROM blacklist_snapshots b WHERE b.file_path = a.file_path) AS rows_read,
  count(d.op) FILTER (WHERE d.op = 'INS') AS ins, count(d.op) FILTER (WHERE d.op = 'UP') AS up,
  count(d.op) FILTER (WHERE d.op = 'DEL') AS del, count(d.op) FILTER (WHERE d.op = 'SAME') AS same
FROM accepted a
LEFT JOIN (SELECT 'terminals' AS category, snapshot_date, op FROM term_diff
           UNION ALL SELECT 'passport_blacklist', snapshot_date, op FROM bl_diff) d
  ON d.category = a.category AND d.snapshot_date = a.file_date
WHERE a.category IN ('terminals', 'passport_blacklist')
GROUP BY a.file_path, a.category, a.file_date
"""

CLEAN_BLACKLIST_SQL = _with(_FILES, _BLACKLIST) + "SELECT file_path, row_no, received_dt, passport_num FROM bl_clean"
NORMALIZE_PASSPORT_SQL = "SELECT client_id, passport_num, replace(passport_num, ' ', '') AS passport_key FROM holders"
SNAPSHOT_DIFF_BLACKLIST_SQL = _with(_FILES, _BLACKLIST) + "SELECT snapshot_date, passport_num, op FROM bl_diff"
BLACKLIST_HISTORY_SQL = _with(_FILES, _BLACKLIST) + "SELECT * FROM bl_hist"
BLACKLIST_CHANGE_LOG_SQL = _with(_FILES, _BLACKLIST) + r"""
SELECT passport_num, received_dt, op AS operation_type, snapshot_date, TIMESTAMP '2024-04-11 06:30:00' AS changed_at
FROM bl_diff WHERE op <> 'SAME'
"""
LATEST_ENTRY_MONTH_SQL = _with(_FILES, _BLACKLIST) + (
    "SELECT file_path, snapshot_date, CAST(cutoff AS DATE) AS cutoff FROM bl_cutoff"
)
EXPIRE_BLACKLIST_SQL = _with(_FILES, _BLACKLIST) + r"""
SELECT h.passport_num, h.received_dt, s.snapshot_date, CAST(k.cutoff AS DATE) AS cutoff
FROM bl_seq s JOIN bl_cutoff k USING (snapshot_date)
JOIN bl_hist h ON h.effective_from <= CAST(s.prev_date AS TIMESTAMP) AND CAST(s.prev_date AS TIMESTAMP) < h.effective_to
WHERE h.received_dt < k.cutoff
"""
BLACKLIST_STATE_AS_OF_SQL = _with(_FILES, _BLACKLIST) + r"""
SELECT passport_num, received_dt FROM bl_first
WHERE snapshot_date = (SELECT max(snapshot_date) FROM bl_files WHERE snapshot_date <= DATE '2024-04-07')
  AND date_trunc('month', snapshot_date) = DATE '2024-04-01'
  AND received_dt BETWEEN DATE '2024-04-01' AND DATE '2024-04-07'
"""

HOLDER_REPORT_IDENTITY_SQL = r"""
SELECT client_id, passport_num AS passport,
       coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio, phone
FROM holders
"""
WITH_CARD_OWNER_SQL = _with(*_ALL) + (
    "SELECT trans_id, trans_date, card_num, account, account_valid_to, client_id, passport_num, passport_valid_to FROM owned"
)
ORPHAN_TRANSACTIONS_SQL = _with(_FILES, _TX) + r"""
SELECT t.trans_id, t.card_num,
  CASE WHEN NOT EXISTS (SELECT 1 FROM cards c WHERE c.card_num = t.card_num) THEN 'card'
       WHEN NOT EXISTS (SELECT 1 FROM cards c JOIN accounts a ON a.account = c.account WHERE c.card_num = t.card_num) THEN 'account'
       ELSE 'client' END AS broken_link
FROM tx t
WHERE NOT EXISTS (SELECT 1 FROM cards c JOIN accounts a ON a.account = c.account JOIN holders h ON h.client_id = a.client
                  WHERE c.card_num = t.card_num)
"""
WITH_TERMINAL_SQL = _with(*_ALL) + "SELECT trans_id, trans_date, card_num, terminal, terminal_type, terminal_city FROM located"
UNKNOWN_TERMINALS_SQL = _with(*_ALL) + r"""
SELECT terminal, trans_day, count(*) AS transactions FROM tx
WHERE trans_id NOT IN (SELECT trans_id FROM located) GROUP BY terminal, trans_day
"""
TRANSACTION_BLACKLIST_STATUS_SQL = _with(*_ALL) + "SELECT trans_id, passport_num, blocked FROM status"
PREVIOUS_LOCATION_SQL = _with(*_ALL) + r"""
SELECT trans_id, card_num, trans_date, terminal_city,
       lag(terminal_city) OVER w AS prev_city, lag(trans_date) OVER w AS prev_date
FROM located WINDOW w AS (PARTITION BY card_num, trans_day ORDER BY trans_date, trans_id)
"""
PREVIOUS_ATTEMPTS_SQL = _with(_FILES, _TX) + r"""
SELECT trans_id, card_num, trans_date, amt, oper_result,
       lag(amt) OVER w AS amt1, lag(oper_result) OVER w AS result1, lag(trans_date) OVER w AS date1,
       lag(amt, 2) OVER w AS amt2, lag(oper_result, 2) OVER w AS result2, lag(trans_date, 2) OVER w AS date2
FROM tx WHERE oper_result IN ('SUCCESS', 'REJECT')
WINDOW w AS (PARTITION BY card_num, trans_day ORDER BY trans_date, trans_id)
"""

FRAUD_EXPIRED_PASSPORT_SQL = _with(*_ALL) + _HITS + (
    "owned WHERE oper_result = 'SUCCESS' AND CAST(passport_valid_to AS TIMESTAMP) < trans_date"
)
FRAUD_BLACKLISTED_PASSPORT_SQL = _with(*_ALL) + _HITS + "status WHERE oper_result = 'SUCCESS' AND blocked"
FRAUD_INVALID_CONTRACT_SQL = _with(*_ALL) + _HITS + (
    "owned WHERE oper_result = 'SUCCESS' AND CAST(account_valid_to AS TIMESTAMP) < trans_date"
)
FRAUD_CITY_HOP_SQL = (
    _with(*_ALL, _hop("card_num, trans_day").replace("{src}", "located"))
    + _HITS + "hops JOIN owners USING (card_num)"
)
FRAUD_CITY_HOP_CROSS_DAY_SQL = (
    _with(*_ALL, _hop("card_num").replace("{src}", "located")) + _HITS + "hops JOIN owners USING (card_num)"
)
FRAUD_CITY_HOP_BY_CLIENT_SQL = _with(
    *_ALL,
    "owned_located AS (SELECT o.*, l.terminal_city FROM owned o JOIN located l USING (trans_id))",
    _hop("client_id, trans_day").replace("{src}", "owned_located"),
) + _HITS + "hops"
FRAUD_AMOUNT_PROBING_SQL = _with(*_ALL, _probe("card_num, trans_day")) + _HITS + "probes JOIN owners USING (card_num)"
FRAUD_AMOUNT_PROBING_CROSS_DAY_SQL = _with(*_ALL, _probe("card_num")) + _HITS + "probes JOIN owners USING (card_num)"
FRAUD_AMOUNT_PROBING_LENGTH4_SQL = (
    _with(*_ALL, _probe("card_num, trans_day", 4)) + _HITS + "probes JOIN owners USING (card_num)"
)


_READY = "ready AS (SELECT file_date FROM accepted GROUP BY file_date HAVING count(DISTINCT category) = 3)"


def _report_sql(days: str, through_day: bool = False) -> str:
    """Report rows of the business days listed by the ``days`` CTE body."""
    if through_day:
        passport_end = "passport_valid_to < trans_day"
        contract_end = "account_valid_to < trans_day"
    else:
        passport_end = "CAST(passport_valid_to AS TIMESTAMP) < trans_date"
        contract_end = "CAST(account_valid_to AS TIMESTAMP) < trans_date"
    hop = _hop("card_num, trans_day").replace("{src}", "located")
    probe = _probe("card_num, trans_day")
    return _with(*_ALL, hop, probe, _READY, f"days AS ({days})") + rf"""
, hits AS (
  SELECT trans_id, trans_date, trans_day, passport_num, fio, phone, 'passport_invalid' AS event_type FROM status
  WHERE oper_result = 'SUCCESS' AND ({passport_end} OR blocked)
  UNION ALL
  SELECT trans_id, trans_date, trans_day, passport_num, fio, phone, 'contract_invalid' FROM owned
  WHERE oper_result = 'SUCCESS' AND {contract_end}
  UNION ALL
  SELECT h.trans_id, h.trans_date, h.trans_day, o.passport_num, o.fio, o.phone, 'city_hop' FROM hops h JOIN owners o USING (card_num)
  UNION ALL
  SELECT p.trans_id, p.trans_date, p.trans_day, o.passport_num, o.fio, o.phone, 'amount_probing' FROM probes p JOIN owners o USING (card_num)
)
SELECT DISTINCT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type,
       TIMESTAMP '2024-04-11 07:00:00' AS report_dt, CAST(trans_date AS DATE) AS report_period
FROM hits WHERE trans_day IN (SELECT trans_day FROM days)
"""


FRAUD_REPORT_SQL = _report_sql("SELECT file_date AS trans_day FROM ready")
FRAUD_REPORT_VALID_THROUGH_DAY_SQL = _report_sql("SELECT file_date AS trans_day FROM ready", through_day=True)
INCREMENTAL_REPORT_SQL = _report_sql("SELECT file_date AS trans_day FROM ready WHERE file_date > DATE '2024-03-31'")
FRAUD_REPORT_FOR_DAY_SQL = _report_sql("SELECT DATE '2024-04-02' AS trans_day")
FRAUD_HITS_BY_DAY_RULE_SQL = (
    "SELECT report_period, event_type, count(*) AS hits, count(DISTINCT passport) AS holders FROM ("
    + FRAUD_REPORT_SQL
    + ") GROUP BY report_period, event_type"
)
REPEAT_OFFENDERS_SQL = (
    "SELECT passport, min(fio) AS fio, count(DISTINCT report_period) AS days, count(*) AS hits, "
    "list_sort(list_distinct(list(event_type))) AS rules, min(event_dt) AS first_event, max(event_dt) AS last_event FROM ("
    + FRAUD_REPORT_SQL
    + ") GROUP BY passport HAVING count(DISTINCT report_period) >= 2"
)
REPORT_HIGH_WATER_MARK_SQL = "SELECT max(report_period) AS last_period FROM (" + FRAUD_REPORT_SQL + ")"

RECORD_LOAD_SQL = _with(_FILES) + r"""
SELECT file_path, file_name, category, file_date, TIMESTAMP '2024-04-11 06:30:00' AS process_dt, sha256(file_path) AS load_id
FROM accepted
"""
LOAD_DIMENSIONS_SQL = "SELECT DISTINCT card_num, account, create_dt, update_dt FROM cards"

FRAUD_CITY_HOP_BY_CLIENT_CROSS_DAY_SQL = _with(
    *_ALL,
    "owned_located AS (SELECT o.*, l.terminal_city FROM owned o JOIN located l USING (trans_id))",
    _hop("client_id").replace("{src}", "owned_located"),
) + _HITS + "hops"
REJECTED_ROWS_LOG_SQL = (
    CHECK_TRANSACTION_ROWS_SQL.replace("SELECT file_path, row_no, transaction_id,\n", "SELECT file_path, row_no, transaction_id, TIMESTAMP '2024-04-11 06:30:00' AS process_dt,\n", 1)
)
REPORT_RUNS_LOG_SQL = (
    "WITH report AS (" + FRAUD_REPORT_SQL + "), "
    + "days AS (SELECT file_date FROM (" + READY_DAYS_SQL + ") WHERE ready) "
    + "SELECT d.file_date AS report_period, TIMESTAMP '2024-04-11 07:00:00' AS report_dt, count(r.event_type) AS hits "
    + "FROM days d LEFT JOIN report r ON r.report_period = d.file_date GROUP BY d.file_date"
)


def _merge_sql(block: str, hist: str, day: str) -> str:
    """History rows over the files up to a day that begin or end on it."""
    files = _FILES.replace("WHERE reason IS NULL)", f"WHERE reason IS NULL AND file_date <= DATE '{day}')")
    return _with(files, block) + f"SELECT * FROM {hist} WHERE TIMESTAMP '{day} 00:00:00' IN (effective_from, effective_to)"


MERGE_TERMINAL_SNAPSHOT_SQL = _merge_sql(_TERMINALS, "term_hist", "2024-03-30")
MERGE_BLACKLIST_SNAPSHOT_SQL = _merge_sql(_BLACKLIST, "bl_hist", "2024-04-01")

_FLAGS = "WITH flags AS (" + " UNION ALL ".join(
    f"SELECT trans_id, '{rule}' AS rule FROM ({sql})"
    for rule, sql in (
        ("passport_invalid", FRAUD_EXPIRED_PASSPORT_SQL),
        ("passport_invalid", FRAUD_BLACKLISTED_PASSPORT_SQL),
        ("contract_invalid", FRAUD_INVALID_CONTRACT_SQL),
        ("city_hop", FRAUD_CITY_HOP_SQL),
        ("amount_probing", FRAUD_AMOUNT_PROBING_SQL),
    )
) + "), rules AS (SELECT trans_id, list_sort(list(DISTINCT rule)) AS rules FROM flags GROUP BY trans_id), " + (
    "tx AS (" + LOADED_TRANSACTIONS_SQL + "), ready AS (SELECT file_date FROM (" + READY_DAYS_SQL + ") WHERE ready), "
    "owned AS (" + WITH_CARD_OWNER_SQL + "), located AS (" + WITH_TERMINAL_SQL + ")\n"
)
TERMINAL_FRAUD_RATES_SQL = _FLAGS + r"""
SELECT terminal, count(*) AS transactions, count(rules) AS flagged,
  coalesce(sum(CASE WHEN rules IS NOT NULL THEN amt END), 0)::DECIMAL(28,2) AS flagged_amt, count(rules) / count(*) AS flagged_share
FROM tx LEFT JOIN rules USING (trans_id) WHERE trans_day IN (SELECT file_date FROM ready) GROUP BY terminal
"""
TRANSACTION_MART_SQL = _FLAGS + r"""
SELECT t.*, o.account, o.client_id, l.terminal_type, l.terminal_city, coalesce(r.rules, []) AS rules
FROM tx t LEFT JOIN owned o USING (trans_id) LEFT JOIN located l USING (trans_id) LEFT JOIN rules r USING (trans_id)
"""
FRAUD_CASES_SQL = _FLAGS + r"""
, hits AS (
  SELECT o.client_id, t.*, r.rules FROM tx t JOIN rules r USING (trans_id) JOIN owned o USING (trans_id)
  WHERE t.trans_day IN (SELECT file_date FROM ready)
),
opened AS (
  SELECT *, coalesce(trans_date > lag(trans_date) OVER w + INTERVAL 86400 SECOND, true)::INT AS opens FROM hits
  WINDOW w AS (PARTITION BY client_id ORDER BY trans_date, trans_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY client_id ORDER BY trans_date, trans_id) AS n FROM opened)
SELECT client_id, min(trans_date) AS case_start, max(trans_date) AS case_end, count(*) AS hits, count(DISTINCT card_num) AS cards,
  list_sort(list_distinct(flatten(list(rules)))) AS rules,
  coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0)::DECIMAL(28,2) AS lost_amt
FROM numbered GROUP BY client_id, n
"""
COMMON_PURCHASE_POINTS_SQL = _FLAGS + r"""
, uses AS (SELECT terminal, card_num, min(trans_date) AS first_use FROM tx WHERE card_num IS NOT NULL AND terminal IS NOT NULL GROUP BY ALL),
alerts AS (
  SELECT card_num, terminal, trans_date FROM tx WHERE trans_id IN (SELECT trans_id FROM flags WHERE rule IN ('city_hop', 'amount_probing'))
)
SELECT terminal, count(*) AS cards, count(*) FILTER (WHERE later) AS later_flagged, count(*) FILTER (WHERE later) / count(*) AS later_share
FROM (
  SELECT u.*, EXISTS (SELECT 1 FROM alerts a WHERE a.card_num = u.card_num AND a.trans_date > u.first_use AND a.terminal IS DISTINCT FROM u.terminal) AS later
  FROM uses u
) GROUP BY terminal
"""


def _cells(table: str, category: str, rules: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT file_path, row_no, '{column}' AS column_name, {case} AS rule FROM {table} "
        f"JOIN (SELECT file_path FROM checked WHERE category = '{category}' AND coalesce(reason, 'bad_rows') = 'bad_rows') USING (file_path)"
        for column, case in rules.items()
    )


def _cell(column: str, needed: bool = False, bad: str = "false", longest: int = 256) -> str:
    missing = rf"WHEN {column} IS NULL OR regexp_matches({column}, '^\s*$') THEN 'missing' " if needed else ""
    return f"CASE {missing}WHEN {bad} THEN 'invalid' WHEN length({column}) > {longest} THEN 'too_long' END"


FEED_CONSTRAINT_VIOLATIONS_SQL = _with(_FILES) + "SELECT * FROM (" + " UNION ALL ".join(
    (
        _cells("txn_feed", "transactions", {
            "transaction_id": _cell("transaction_id", True),
            "transaction_date": _cell(
                "transaction_date", True,
                f"NOT regexp_matches(transaction_date, {_TS}) OR try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NULL", 10**6,
            ),
            **{c: _cell(c) for c in ("card_num", "oper_type", "oper_result", "terminal")},
        }),
        _cells("terminal_snapshots", "terminals", {
            "terminal_id": _cell("terminal_id", True), "terminal_type": _cell("terminal_type"),
            "terminal_city": _cell("terminal_city"), "terminal_address": _cell("terminal_address", longest=500),
        }),
        _cells("blacklist_snapshots", "passport_blacklist", {
            "entry_date": _cell(
                "entry_date", True, f"NOT regexp_matches(entry_date, {_ENTRY}) OR try_strptime(entry_date, '%d.%m.%Y') IS NULL", 10**6
            ),
            "passport": _cell("passport", True).replace("length(passport)", "length(replace(passport, ' ', ''))"),
        }),
    )
) + ") WHERE rule IS NOT NULL"
