"""Reference SQL (DuckDB) for the reports on loads, restatements and published models.

Like the statements in :mod:`ledgerspark.plans.sql`, on which these build, they
restate each result in the plainest form over the landed tables.
"""

from __future__ import annotations

from ledgerspark.plans import sql
from ledgerspark.plans.publishing import INTERMEDIATE, MARTS
from ledgerspark.plans.specs import FEEDS, FISCAL_YEAR_MAX, FISCAL_YEAR_MIN, OUTLAYS, REVENUES, FeedSpec

_COLUMNS = {
    **{s.staging_name: s.staging_columns for s in FEEDS.values()},
    "int_revenues_monthly": ("period_start_date", "fiscal_year", "us_department_name", "net_cost_month", "department_count"),
    "int_outlays_by_category": ("period_start_date", "fiscal_year", "account_name", "line_item", "consol_cost_amount",
                                "account_name_count"),
    **MARTS,
}


def _published(model: str) -> str:
    layer = "marts" if model in MARTS else "intermediate" if model in INTERMEDIATE else "staging"
    columns = ", ".join(f"'{c}'" for c in _COLUMNS[model])
    return (f"SELECT '{model}' AS model, '{layer}' AS layer, '{'table' if model in MARTS else 'view'}' AS materialized, "
            f"(SELECT count(*) FROM ({getattr(sql, model.upper())})) AS row_count, [{columns}] AS column_names")


PUBLISH_MODELS = " UNION ALL ".join(_published(m) for m in _COLUMNS)


def _tagged(spec: FeedSpec, extra: str = "") -> str:
    """Complete rows in one layout: feed, load, position, record key and group."""
    period = "CAST(date_trunc('month', date) AS DATE)"
    line_item = "line_item" if spec is not REVENUES else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{spec.name}' AS feed, _ingested_at, _source, _ingest_order, date, {period} AS period_start_date, fiscal_year, "
            f"{spec.name_columns[0]} AS name, {line_item} AS line_item, {spec.amount_column} AS amount{extra} FROM ({sql._complete(spec)})")


_BOTH = f"({_tagged(REVENUES)} UNION ALL {_tagged(OUTLAYS)})"
_ALL = f"({' UNION ALL '.join(_tagged(s) for s in FEEDS.values())})"
_KEY = "feed, date, fiscal_year, name, line_item"
_GROUP = "feed, period_start_date, fiscal_year, name, line_item"
_LOADS = " UNION ".join(f"SELECT _ingested_at FROM {n}" for n in FEEDS)

MONTHLY_LOAD_PUBLISH = f"""
WITH rows AS {_ALL},
failed AS (SELECT DISTINCT _ingested_at, feed FROM rows WHERE fiscal_year NOT BETWEEN {FISCAL_YEAR_MIN} AND {FISCAL_YEAR_MAX}),
entered AS (
  SELECT * FROM rows WHERE _ingested_at NOT IN (SELECT _ingested_at FROM failed)
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY _ingested_at, _ingest_order) = 1)
SELECT l._ingested_at, l._ingested_at NOT IN (SELECT _ingested_at FROM failed) AS published,
  coalesce((SELECT list(feed ORDER BY feed) FROM failed f WHERE f._ingested_at = l._ingested_at), []) AS failed_tables,
  {", ".join(f"(SELECT count(*) FROM entered e WHERE e._ingested_at = l._ingested_at AND feed = '{n}') AS {n}_rows" for n in FEEDS)},
  (SELECT count(*) FROM (SELECT DISTINCT period_start_date, fiscal_year FROM entered e
     WHERE e._ingested_at = l._ingested_at AND feed <> 'cash_balance')) AS periods_touched
FROM ({_LOADS}) l"""


def _figures(rows: str) -> str:
    return (f"SELECT {_GROUP}, CAST(sum(amount) AS DECIMAL(28,4)) AS amount, count(*) AS n FROM "
            f"(SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY _ingest_order) = 1) GROUP BY ALL")


_LATEST_LOAD = "(SELECT max(t) FROM (SELECT max(_ingested_at) AS t FROM revenues UNION ALL SELECT max(_ingested_at) FROM outlays))"
_SAME_GROUP = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in _GROUP.split(", "))
WITHDRAW_LOAD = f"""
WITH rows AS {_BOTH}, b AS ({_figures("rows")}),
a AS ({_figures(f"(SELECT * FROM rows WHERE _ingested_at <> {_LATEST_LOAD})")})
SELECT b.feed, b.period_start_date, b.fiscal_year, b.name, b.line_item, b.amount AS amount_before, a.amount AS amount_after,
  b.n AS rows_before, coalesce(a.n, 0) AS rows_after
FROM b LEFT JOIN a ON {_SAME_GROUP} WHERE b.amount IS DISTINCT FROM a.amount OR b.n IS DISTINCT FROM a.n"""

# Every load looks at all rows landed until then.
TOTALS_AS_OF_LOAD = f"""
WITH rows AS {_BOTH},
loads AS (SELECT DISTINCT 'revenues' AS feed, _ingested_at AS t FROM revenues UNION SELECT DISTINCT 'outlays', _ingested_at FROM outlays),
known AS (
  SELECT r.feed, t, r.fiscal_year, r.amount FROM rows r JOIN loads l ON l.feed = r.feed AND r._ingested_at <= t
  QUALIFY row_number() OVER (PARTITION BY t, r.feed, date, fiscal_year, name, line_item ORDER BY _ingest_order DESC) = 1),
totals AS (SELECT feed, t, fiscal_year, CAST(sum(amount) AS DECIMAL(38,4)) AS total, count(*) AS records FROM known GROUP BY ALL)
SELECT feed, t AS _ingested_at, fiscal_year, total, records,
  CAST(total - coalesce(lag(total) OVER (PARTITION BY feed, fiscal_year ORDER BY t), 0) AS DECIMAL(38,4)) AS change FROM totals"""

RESTATEMENT_IMPACT = f"""
SELECT fiscal_year, agency_name, CAST(sum(a) AS DECIMAL(38,4)) AS first_total, CAST(sum(z) AS DECIMAL(38,4)) AS latest_total,
  CAST(sum(z) - sum(a) AS DECIMAL(38,4)) AS difference, count(*) AS records, count(*) FILTER (a <> z) AS restated_records
FROM (SELECT date, fiscal_year, agency_name, arg_min(net_cost, _ingest_order) AS a, arg_max(net_cost, _ingest_order) AS z
      FROM ({sql._complete(REVENUES)}) GROUP BY ALL) GROUP BY ALL"""

UPSERT_TOUCHED_MONTHS = f"""
WITH last AS (SELECT * FROM {_ALL} QUALIFY row_number() OVER (PARTITION BY {_KEY}, _ingested_at ORDER BY _ingest_order DESC) = 1),
steps AS (SELECT *, lag(amount) OVER (PARTITION BY {_KEY} ORDER BY _ingested_at) AS was FROM last)
SELECT feed, _ingested_at, period_start_date, count(*) FILTER (was IS NULL) AS inserted, count(was) AS updated,
  CAST(sum(amount - coalesce(was, 0)) AS DECIMAL(38,4)) AS amount_change
FROM steps WHERE was IS DISTINCT FROM amount GROUP BY ALL"""

STREAMING_BACKFILL_FACTS = _figures(_BOTH)

def _quarantined(spec: FeedSpec) -> str:
    """Rejected rows counted one by one, with what the history cleaning keeps beside them."""
    kept = (f"(SELECT _ingest_order FROM ({sql._complete(spec)}) QUALIFY row_number() OVER "
            f"(PARTITION BY {', '.join(spec.history_keys)} ORDER BY _ingest_order) = 1)")
    return f"""
SELECT '{spec.name}' AS feed, l._ingested_at, reason, l.n AS load_rows,
  count(x._ingest_order) AS rejected_rows, count(x._ingest_order) FILTER (x._ingest_order NOT IN (SELECT * FROM {kept})) AS rejected_in_history
FROM (SELECT _ingested_at, count(*) AS n FROM {spec.name} GROUP BY ALL) l CROSS JOIN (VALUES ('incomplete'), ('duplicate')) v(reason)
LEFT JOIN (SELECT r._ingest_order, r.reason, f._ingested_at FROM ({sql._rejected(spec)}) r JOIN {spec.name} f USING (_ingest_order)) x
  USING (_ingested_at, reason) GROUP BY ALL"""


QUARANTINE_SUMMARY = " UNION ALL ".join(f"({_quarantined(s)})" for s in FEEDS.values())

CASH_POSITION_CHANGES = f"""
WITH t AS (SELECT account, month_end, CAST(sum(position_amt) AS DECIMAL(28,4)) AS position_total FROM ({sql.CASH_MONTH_END_ASOF}) GROUP BY ALL),
p AS (SELECT *, lag(position_total) OVER (PARTITION BY account ORDER BY month_end) AS previous_total FROM t)
SELECT *, CAST(position_total - previous_total AS DECIMAL(38,4)) AS change,
  coalesce(10 * abs(position_total - previous_total) > abs(previous_total), false) AS flagged FROM p"""

FIGURE_LINEAGE = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY _ingest_order) = 1 AS counts FROM {_BOTH})
SELECT {_GROUP}, _ingested_at, _source, count(*) FILTER (counts) AS counted_rows,
  CAST(coalesce(sum(amount) FILTER (counts), 0) AS DECIMAL(28,4)) AS amount, count(*) FILTER (NOT counts) AS ignored_rows
FROM r GROUP BY ALL"""


def _repaired(spec: FeedSpec) -> str:
    """The feed with a repaired record date in place of one that doesn't parse."""
    y, m, d = (sql._strip(f"record_calendar_{part}") for part in ("year", "month", "day"))
    named = (f"CASE WHEN regexp_full_match({y}, '[0-9]{{4}}') AND regexp_full_match({m}, '[0-9]{{1,2}}') "
             f"AND regexp_full_match({d}, '[0-9]{{1,2}}') THEN strftime(TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE), '%Y-%m-%d') END")
    return (f"(SELECT * REPLACE (coalesce(CASE WHEN ({sql._date('record_date')}) IS NOT NULL THEN record_date END, {named}) "
            f"AS record_date) FROM {spec.name})")


def _month_totals(repaired: bool) -> str:
    parts = []
    for spec in (REVENUES, OUTLAYS):
        rows = _tagged(spec)
        parts.append(rows.replace(f"FROM {spec.name})", f"FROM {_repaired(spec)})") if repaired else rows)
    return f"SELECT feed, period_start_date, fiscal_year, sum(amount) AS t, sum(n) AS n FROM ({_figures(f'({" UNION ALL ".join(parts)})')}) GROUP BY ALL"


RECOVER_UNDATED_RECORDS = f"""
SELECT feed, period_start_date, fiscal_year, CAST(coalesce(sum(t) FILTER (side = 0), 0) AS DECIMAL(38,4)) AS total_before,
  CAST(coalesce(sum(t) FILTER (side = 1), 0) AS DECIMAL(38,4)) AS total_after,
  CAST(coalesce(sum(n) FILTER (side = 0), 0) AS BIGINT) AS records_before, CAST(coalesce(sum(n) FILTER (side = 1), 0) AS BIGINT) AS records_after
FROM (SELECT 0 AS side, * FROM ({_month_totals(False)}) UNION ALL SELECT 1, * FROM ({_month_totals(True)})) GROUP BY ALL
HAVING total_before <> total_after OR records_before <> records_after"""

_PAGES = """
cfg AS (SELECT DISTINCT feed, endpoint, page_size, unnest(fiscal_years) AS fiscal_year FROM feed_config),
p AS (SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
        AND json_type(body, '$.data') = 'ARRAY' END, false) AS good FROM api_pages)"""
PAGE_REQUEST_PLAN = f"""
WITH {_PAGES},
n AS (SELECT endpoint, fiscal_year, max(TRY_CAST(json_extract_string(body, '$.meta."total-pages"') AS BIGINT)) AS pages
      FROM p WHERE good GROUP BY ALL),
r AS (SELECT cfg.*, CAST(unnest(range(1, greatest(coalesce(pages, 1), 1) + 1)) AS INTEGER) AS page_number
      FROM cfg LEFT JOIN n USING (endpoint, fiscal_year)),
a AS (SELECT endpoint, fiscal_year, page_number, count(*) AS attempts, bool_or(good) AS saved FROM p GROUP BY ALL)
SELECT feed, fiscal_year, page_number, endpoint,
  ['filters=record_fiscal_year:eq:' || fiscal_year, 'page[size]=' || page_size, 'page_number=' || page_number, 'sort=record_date'] AS parameters,
  coalesce(attempts, 0) AS attempts, CASE WHEN saved THEN 'saved' WHEN attempts > 0 THEN 'failed' ELSE 'missing' END AS status
FROM r LEFT JOIN a USING (endpoint, fiscal_year, page_number)"""

RESUME_INGEST = f"""
WITH {_PAGES},
f AS (SELECT feed, p.* FROM p JOIN cfg USING (endpoint, fiscal_year)),
s AS (SELECT make_timestamp((epoch_us(min(fetched_at)) + epoch_us(max(fetched_at))) // 2) AS stop FROM f),
g AS (SELECT *, fetched_at <= stop::TIMESTAMPTZ AS early, row_number() OVER (PARTITION BY feed, fiscal_year, page_number
        ORDER BY NOT good, fetched_at, fetch_id) AS pick FROM f, s),
b AS (SELECT feed, fiscal_year, page_number, fetched_at AS t, fetch_id AS id, early, good,
        CASE WHEN good THEN json_array_length(body, '$.data') END AS records FROM g WHERE pick = 1)
SELECT b.feed, b.fiscal_year, b.page_number, CASE WHEN b.good AND b.early THEN 'kept' WHEN b.good THEN 'fetched' ELSE 'failed' END AS outcome,
  (SELECT count(*) FROM g WHERE g.feed = b.feed AND g.fiscal_year = b.fiscal_year AND g.page_number = b.page_number AND NOT g.early
     AND NOT (b.good AND b.early) AND (NOT b.good OR (g.fetched_at, g.fetch_id) <= (b.t, b.id))) AS requests,
  CASE WHEN b.good THEN b.id END AS fetch_id, b.records FROM b"""
