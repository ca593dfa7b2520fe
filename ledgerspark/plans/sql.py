"""Reference SQL for the cleaning and Gold queries, written for DuckDB.

These statements restate what each job computes in plain SQL over the landed
tables (registered as views named ``revenues``, ``outlays``,
``cash_balance``, ...).  The test suite runs them in DuckDB and compares the
results with the Spark jobs, so the two implementations check each other.
"""

from __future__ import annotations

from ledgerspark.plans.specs import CASH_BALANCE, FISCAL_YEAR_MAX, FISCAL_YEAR_MIN, OUTLAYS, REVENUES, FeedSpec

# Leading and trailing characters removed by the strip rule (Unicode white
# space plus U+001C to U+001F), as an RE2 character class.
_WS = (
    r"[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amount(x: str) -> str:
    s = f"replace({_strip(x)}, ',', '')"
    r = f"round(TRY_CAST({s} AS DECIMAL(38,18)), 4)"
    return (
        f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') AND abs({r}) < 100000000000000 "
        f"THEN CAST({r} AS DECIMAL(18,4)) END"
    )


def _date(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END"


def _year(x: str) -> str:
    s = _strip(x)
    d = f"TRY_CAST({s} AS DECIMAL(38,10))"
    return (
        f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') AND {d} = floor({d}) "
        f"THEN TRY_CAST({d} AS BIGINT) END"
    )


def _conformed(spec: FeedSpec) -> str:
    names = ", ".join(f"{_strip(src)} AS {tgt}" for tgt, src in spec.names)
    return (
        f"SELECT *, {_date(spec.date_source)} AS date, {_year(spec.year_source)} AS fiscal_year, "
        f"{names}, {_amount(spec.raw_amount)} AS {spec.amount_column} FROM {spec.name}"
    )


def _complete(spec: FeedSpec) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    return f"SELECT * FROM ({_conformed(spec)}) WHERE {cond}"


def _silver(spec: FeedSpec, keys: tuple[str, ...]) -> str:
    cols = ", ".join(spec.silver_columns)
    part = ", ".join(keys)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY _ingest_order) AS rn "
        f"FROM ({_complete(spec)})) WHERE rn = 1"
    )


def _staged(spec: FeedSpec, silver_sql: str) -> str:
    cols = ", ".join(f"{src} AS {tgt}" for tgt, src in spec.staging)
    return f"SELECT {cols}, _ingested_at, _source FROM ({silver_sql})"


SILVER_REVENUES = _silver(REVENUES, REVENUES.parity_keys)
SILVER_OUTLAYS = _silver(OUTLAYS, OUTLAYS.parity_keys)
SILVER_CASH_BALANCE = _silver(CASH_BALANCE, CASH_BALANCE.parity_keys)
SILVER_REVENUES_HISTORY = _silver(REVENUES, REVENUES.history_keys)
SILVER_OUTLAYS_HISTORY = _silver(OUTLAYS, OUTLAYS.history_keys)
SILVER_CASH_BALANCE_HISTORY = _silver(CASH_BALANCE, CASH_BALANCE.history_keys)

STG_REVENUES = _staged(REVENUES, SILVER_REVENUES)
STG_OUTLAYS = _staged(OUTLAYS, SILVER_OUTLAYS)
STG_CASH_BALANCE = _staged(CASH_BALANCE, SILVER_CASH_BALANCE)


def _revenues_monthly(stg: str) -> str:
    return (
        "SELECT CAST(date_trunc('month', cost_date) AS DATE) AS period_start_date, fiscal_year, us_department_name, "
        "CAST(sum(net_department_cost) AS DECIMAL(28,4)) AS net_cost_month, CAST(count(*) AS BIGINT) AS department_count "
        f"FROM ({stg}) GROUP BY ALL"
    )


def _outlays_by_category(stg: str) -> str:
    return (
        "SELECT CAST(date_trunc('month', operations_date) AS DATE) AS period_start_date, fiscal_year, account_name, "
        "line_item, CAST(sum(consolidated_ops_cost) AS DECIMAL(28,4)) AS consol_cost_amount, "
        f"CAST(count(*) AS BIGINT) AS account_name_count FROM ({stg}) GROUP BY ALL"
    )


def _dimension(stg_rev: str, stg_out: str, fiscal_quarters: bool) -> str:
    if fiscal_quarters:
        quarter = (
            "'FY' || CAST(fiscal_year AS VARCHAR) || '-Q' || "
            "CAST(floor(((month(period_start_date) - 10 + 12) % 12) / 3) + 1 AS BIGINT)"
        )
    else:
        quarter = "'FY' || CAST(fiscal_year AS VARCHAR) || '-Q1'"
    return (
        "SELECT CAST(row_number() OVER (ORDER BY period_start_date ASC NULLS LAST, fiscal_year ASC NULLS LAST) AS BIGINT) "
        "AS period_id, period_start_date, fiscal_year, 'FY' || CAST(fiscal_year AS VARCHAR) AS fiscal_year_label, "
        f"{quarter} AS fiscal_quarter_label, strftime(period_start_date, '%B %Y') AS calendar_month_label FROM ("
        f"SELECT fiscal_year, CAST(date_trunc('month', cost_date) AS DATE) AS period_start_date FROM ({stg_rev}) "
        "UNION "
        f"SELECT fiscal_year, CAST(date_trunc('month', operations_date) AS DATE) FROM ({stg_out}))"
    )


def _fact(monthly: str, dim: str, month_join: bool, name_col: str, amount_from: str, amount_to: str, count_col: str) -> str:
    on = "m.fiscal_year = d.fiscal_year" + (" AND m.period_start_date = d.period_start_date" if month_join else "")
    return (
        "SELECT d.period_id, m.period_start_date, d.fiscal_year_label, d.fiscal_quarter_label, d.calendar_month_label, "
        f"m.fiscal_year, m.{name_col}, m.{amount_from} AS {amount_to}, m.{count_col} "
        f"FROM ({monthly}) m LEFT JOIN ({dim}) d ON {on}"
    )


INT_REVENUES_MONTHLY = _revenues_monthly(STG_REVENUES)
INT_OUTLAYS_BY_CATEGORY = _outlays_by_category(STG_OUTLAYS)
DIM_FISCAL_PERIOD = _dimension(STG_REVENUES, STG_OUTLAYS, fiscal_quarters=False)
FCT_REVENUE = _fact(INT_REVENUES_MONTHLY, DIM_FISCAL_PERIOD, False, "us_department_name",
                    "net_cost_month", "net_cost_current_month", "department_count")
FCT_OUTLAYS = _fact(INT_OUTLAYS_BY_CATEGORY, DIM_FISCAL_PERIOD, False, "account_name",
                    "consol_cost_amount", "consol_cost_current_month", "account_name_count")

_STG_REVENUES_HISTORY = _staged(REVENUES, SILVER_REVENUES_HISTORY)
_STG_OUTLAYS_HISTORY = _staged(OUTLAYS, SILVER_OUTLAYS_HISTORY)
INT_REVENUES_MONTHLY_HISTORY = _revenues_monthly(_STG_REVENUES_HISTORY)
INT_OUTLAYS_BY_CATEGORY_HISTORY = _outlays_by_category(_STG_OUTLAYS_HISTORY)
DIM_FISCAL_PERIOD_HISTORY = _dimension(_STG_REVENUES_HISTORY, _STG_OUTLAYS_HISTORY, fiscal_quarters=True)
FCT_REVENUE_HISTORY = _fact(INT_REVENUES_MONTHLY_HISTORY, DIM_FISCAL_PERIOD_HISTORY, True, "us_department_name",
                            "net_cost_month", "net_cost_current_month", "department_count")
FCT_OUTLAYS_HISTORY = _fact(INT_OUTLAYS_BY_CATEGORY_HISTORY, DIM_FISCAL_PERIOD_HISTORY, True, "account_name",
                            "consol_cost_amount", "consol_cost_current_month", "account_name_count")


def _audit(spec: FeedSpec, silver_sql: str) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    return (
        f"SELECT '{spec.name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, "
        f"CAST(count(*) FILTER (WHERE NOT ({cond})) AS BIGINT) AS rows_incomplete, "
        f"CAST(count(*) FILTER (WHERE {cond}) - (SELECT count(*) FROM ({silver_sql})) AS BIGINT) AS rows_duplicate, "
        f"CAST((SELECT count(*) FROM ({silver_sql})) AS BIGINT) AS rows_out FROM ({_conformed(spec)})"
    )


ROW_AUDIT = " UNION ALL ".join(
    _audit(s, q) for s, q in ((REVENUES, SILVER_REVENUES), (OUTLAYS, SILVER_OUTLAYS), (CASH_BALANCE, SILVER_CASH_BALANCE))
)


def _between(name: str, silver_sql: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, 'between' AS rule, 'fiscal_year' AS column_name, "
        "CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) FILTER (WHERE fiscal_year < {FISCAL_YEAR_MIN} OR fiscal_year > {FISCAL_YEAR_MAX}) AS BIGINT) AS violations "
        f"FROM ({silver_sql})"
    )


_REPORT = " UNION ALL ".join(
    _between(n, q) for n, q in (("revenues", SILVER_REVENUES), ("outlays", SILVER_OUTLAYS), ("cash_balance", SILVER_CASH_BALANCE))
)
VALIDATION_REPORT = f"SELECT *, violations = 0 AS success FROM ({_REPORT})"
QUALITY_GATE = (
    "SELECT table_name, bool_and(success) AS passed, CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed_rules "
    f"FROM ({VALIDATION_REPORT}) GROUP BY table_name"
)


# -- Analyses over the history models ------------------------------------------

_IRMH = INT_REVENUES_MONTHLY_HISTORY
_DEPT_MONTHS = (
    "SELECT us_department_name, period_start_date, CAST(sum(net_cost_month) AS DECIMAL(38,4)) AS net_cost_month "
    f"FROM ({_IRMH}) GROUP BY ALL"
)
_QUARTER = "CAST(regexp_extract(fiscal_quarter_label, '-Q([0-9]+)$', 1) AS INTEGER)"

HISTORY_RECONCILIATION = f"""
SELECT feed, fiscal_year,
       CAST(coalesce(sum(sr), 0) AS BIGINT) AS silver_rows, CAST(coalesce(sum(st), 0) AS DECIMAL(38,4)) AS silver_total,
       CAST(coalesce(sum(fr), 0) AS BIGINT) AS fact_rows, CAST(coalesce(sum(ft), 0) AS DECIMAL(38,4)) AS fact_total,
       coalesce(sum(sr), 0) = coalesce(sum(fr), 0) AND coalesce(sum(st), 0) = coalesce(sum(ft), 0) AS matches
FROM (
  SELECT 'revenues' AS feed, fiscal_year, 1 AS sr, net_cost AS st, NULL::BIGINT AS fr, NULL::DECIMAL(38,4) AS ft
  FROM ({SILVER_REVENUES_HISTORY})
  UNION ALL SELECT 'outlays', fiscal_year, 1, consol_cost, NULL, NULL FROM ({SILVER_OUTLAYS_HISTORY})
  UNION ALL SELECT 'revenues', fiscal_year, NULL, NULL, department_count, net_cost_current_month FROM ({FCT_REVENUE_HISTORY})
  UNION ALL SELECT 'outlays', fiscal_year, NULL, NULL, account_name_count, consol_cost_current_month FROM ({FCT_OUTLAYS_HISTORY})
) GROUP BY feed, fiscal_year
"""

CATEGORY_TREND = f"""
WITH f AS ({FCT_REVENUE_HISTORY}),
top AS (SELECT us_department_name FROM f WHERE us_department_name IS NOT NULL
        GROUP BY us_department_name ORDER BY count(*) DESC, us_department_name LIMIT 1)
SELECT fiscal_year, period_start_date, CAST(sum(net_cost_current_month) AS DECIMAL(38,4)) AS net_cost,
       CAST(sum(department_count) AS BIGINT) AS rows
FROM f WHERE us_department_name = (SELECT us_department_name FROM top)
GROUP BY fiscal_year, period_start_date
"""

TOP_YOY_VARIANCE = f"""
WITH f AS (SELECT *, {_QUARTER} AS q FROM ({FCT_REVENUE_HISTORY})),
latest AS (SELECT fiscal_year AS y, q FROM f WHERE fiscal_quarter_label IS NOT NULL ORDER BY fiscal_year DESC, q DESC LIMIT 1),
sides AS (
  SELECT us_department_name,
         sum(CASE WHEN f.fiscal_year = l.y THEN net_cost_current_month END) AS cur,
         sum(CASE WHEN f.fiscal_year = l.y - 1 THEN net_cost_current_month END) AS prior
  FROM f JOIN latest l ON f.q = l.q AND (f.fiscal_year = l.y OR f.fiscal_year = l.y - 1)
  GROUP BY us_department_name),
scored AS (SELECT us_department_name, CAST(coalesce(cur, 0) AS DECIMAL(38,4)) AS current_net_cost,
                  CAST(coalesce(prior, 0) AS DECIMAL(38,4)) AS prior_net_cost FROM sides)
SELECT CAST(row_number() OVER (ORDER BY abs(current_net_cost - prior_net_cost) DESC, us_department_name) AS INTEGER) AS rank,
       us_department_name, current_net_cost, prior_net_cost,
       CAST(current_net_cost - prior_net_cost AS DECIMAL(38,4)) AS change
FROM scored ORDER BY rank LIMIT 1
"""

SHARE_OF_TOTAL = f"""
WITH d AS (SELECT fiscal_year, us_department_name, CAST(sum(net_cost_current_month) AS DECIMAL(38,4)) AS net_cost
           FROM ({FCT_REVENUE_HISTORY}) GROUP BY ALL)
SELECT fiscal_year, us_department_name, net_cost,
       CAST(sum(net_cost) OVER (PARTITION BY fiscal_year) AS DECIMAL(38,4)) AS year_total,
       CASE WHEN sum(net_cost) OVER (PARTITION BY fiscal_year) <> 0
            THEN CAST(net_cost AS DOUBLE) / CAST(sum(net_cost) OVER (PARTITION BY fiscal_year) AS DOUBLE) END AS share
FROM d
"""

QUARTERLY_DEPARTMENT_SUMMARY = f"""
WITH q AS (SELECT fiscal_year, fiscal_quarter_label, us_department_name,
                  CAST(sum(net_cost_current_month) AS DECIMAL(38,4)) AS net_cost,
                  CAST(count(DISTINCT period_start_date) AS BIGINT) AS months
           FROM ({FCT_REVENUE_HISTORY}) WHERE period_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(net_cost) OVER (PARTITION BY fiscal_year, us_department_name) <> 0
               THEN CAST(net_cost AS DOUBLE) / CAST(sum(net_cost) OVER (PARTITION BY fiscal_year, us_department_name) AS DOUBLE)
          END AS year_share
FROM q
"""

DEPARTMENT_FISCAL_YTD = f"""
SELECT fiscal_year, us_department_name, period_start_date,
       CAST(((month(period_start_date) - 10 + 12) % 12) + 1 AS INTEGER) AS fiscal_month, net_cost_month,
       CAST(sum(net_cost_month) OVER (PARTITION BY fiscal_year, us_department_name ORDER BY period_start_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS ytd_net_cost
FROM ({_IRMH})
"""

DEPARTMENT_RANK_BY_YEAR = f"""
WITH t AS (SELECT fiscal_year, us_department_name, CAST(sum(net_cost_month) AS DECIMAL(38,4)) AS net_cost,
                  CAST(count(DISTINCT period_start_date) AS BIGINT) AS months FROM ({_IRMH}) GROUP BY ALL)
SELECT fiscal_year, us_department_name, net_cost,
       CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY net_cost DESC) AS INTEGER) AS cost_rank, months
FROM t
"""

NET_COST_MOVING_AVERAGE = f"""
WITH d AS (SELECT *, year(period_start_date) * 12 + month(period_start_date) AS m FROM ({_DEPT_MONTHS}))
SELECT us_department_name, period_start_date, net_cost_month,
       CAST(sum(net_cost_month) OVER w AS DOUBLE) / 3 AS avg_3m,
       CAST(count(*) OVER w AS INTEGER) AS months_present
FROM d WINDOW w AS (PARTITION BY us_department_name ORDER BY m RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

DEPARTMENT_YOY_MONTHLY = f"""
WITH d AS ({_DEPT_MONTHS})
SELECT a.us_department_name, a.period_start_date, a.net_cost_month AS net_cost, b.net_cost_month AS prior_net_cost,
       CAST(a.net_cost_month - b.net_cost_month AS DECIMAL(38,4)) AS change,
       CASE WHEN b.net_cost_month <> 0
            THEN CAST(a.net_cost_month - b.net_cost_month AS DOUBLE) / CAST(b.net_cost_month AS DOUBLE) END AS change_ratio
FROM d a LEFT JOIN d b ON a.us_department_name = b.us_department_name
 AND b.period_start_date = CAST(a.period_start_date - INTERVAL 12 MONTH AS DATE)
"""

MONTHLY_NET_POSITION = f"""
SELECT period_start_date, fiscal_year, CAST(sum(r) AS DECIMAL(38,4)) AS net_cost,
       CAST(sum(o) AS DECIMAL(38,4)) AS operations_cost,
       CAST(coalesce(sum(r), 0) - coalesce(sum(o), 0) AS DECIMAL(38,4)) AS difference
FROM (SELECT period_start_date, fiscal_year, net_cost_month AS r, NULL::DECIMAL(28,4) AS o FROM ({_IRMH})
      UNION ALL
      SELECT period_start_date, fiscal_year, NULL, consol_cost_amount FROM ({INT_OUTLAYS_BY_CATEGORY_HISTORY}))
GROUP BY period_start_date, fiscal_year
"""

_PIVOT_COLUMNS = ", ".join(
    f"CAST(sum(net_cost_month) FILTER (WHERE ((month(period_start_date) - 10 + 12) % 12) + 1 = {i}) AS DECIMAL(38,4)) AS m{i:02d}"
    for i in range(1, 13)
)
DEPARTMENT_MONTH_PIVOT = f"""
SELECT fiscal_year, us_department_name, {_PIVOT_COLUMNS}, CAST(sum(net_cost_month) AS DECIMAL(38,4)) AS total
FROM ({_IRMH}) GROUP BY fiscal_year, us_department_name
"""

ACCOUNT_LINE_ITEM_ROLLUP = f"""
SELECT CAST(CASE grouping(fiscal_year, account, line_item) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       fiscal_year, account, line_item, CAST(sum(consol_cost) AS DECIMAL(38,4)) AS amount, CAST(count(*) AS BIGINT) AS rows
FROM ({SILVER_OUTLAYS_HISTORY}) GROUP BY ROLLUP (fiscal_year, account, line_item)
"""

PERIOD_COVERAGE_GAPS = f"""
WITH m AS (SELECT DISTINCT agency_name, CAST(date_trunc('month', date) AS DATE) AS month FROM ({SILVER_REVENUES_HISTORY})),
b AS (SELECT agency_name, min(month) AS first_month, max(month) AS last_month, count(*) AS months_present FROM m GROUP BY ALL),
g AS (SELECT agency_name, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
miss AS (SELECT g.agency_name, list(g.month ORDER BY g.month) AS missing_months FROM g
         LEFT JOIN m ON g.agency_name = m.agency_name AND g.month = m.month WHERE m.month IS NULL GROUP BY ALL)
SELECT b.agency_name, first_month, last_month, CAST(months_present AS BIGINT) AS months_present,
       CAST(coalesce(len(missing_months), 0) AS BIGINT) AS months_missing,
       coalesce(missing_months, []::DATE[]) AS missing_months
FROM b LEFT JOIN miss ON b.agency_name = miss.agency_name
"""

NET_COST_TREND_FORECAST = f"""
WITH p AS (SELECT us_department_name, period_start_date,
                  CAST(12 * (year(period_start_date) - 2019) + month(period_start_date) - 10 AS DOUBLE) AS x,
                  CAST(net_cost_month AS DOUBLE) AS y FROM ({_DEPT_MONTHS})),
f AS (SELECT us_department_name, CAST(count(*) AS BIGINT) AS months, regr_slope(y, x) AS slope,
             regr_intercept(y, x) AS intercept, CAST(max(period_start_date) + INTERVAL 1 MONTH AS DATE) AS next_month
      FROM p GROUP BY us_department_name HAVING count(*) >= 3)
SELECT *, intercept + slope * CAST(12 * (year(next_month) - 2019) + month(next_month) - 10 AS DOUBLE) AS forecast FROM f
"""


# -- Cash positions --------------------------------------------------------------

_CASH_HISTORY_WITH_ORDER = (
    f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, fiscal_year, account, line_item "
    f"ORDER BY _ingest_order) AS rn FROM ({_complete(CASH_BALANCE)})) WHERE rn = 1"
)

CASH_POSITION_LATEST = f"""
SELECT account, line_item, date AS as_of_date, fiscal_year, position_amt, observations FROM (
  SELECT *, row_number() OVER (PARTITION BY account, line_item
                               ORDER BY date DESC, fiscal_year DESC NULLS LAST, _ingest_order) AS pick,
         CAST(count(*) OVER (PARTITION BY account, line_item) AS BIGINT) AS observations
  FROM ({_CASH_HISTORY_WITH_ORDER}) WHERE date IS NOT NULL)
WHERE pick = 1
"""

CASH_MONTH_END_ASOF = f"""
WITH c AS (SELECT * FROM ({_CASH_HISTORY_WITH_ORDER}) WHERE date IS NOT NULL),
g AS (SELECT account, line_item, min(date_trunc('month', date)) AS first_month FROM c GROUP BY ALL),
ends AS (SELECT account, line_item,
                CAST(last_day(unnest(generate_series(first_month, (SELECT max(date_trunc('month', date)) FROM c),
                                                     INTERVAL 1 MONTH))) AS DATE) AS month_end FROM g),
ranked AS (SELECT e.account, e.line_item, e.month_end, c.position_amt, c.date AS source_date,
                  row_number() OVER (PARTITION BY e.account, e.line_item, e.month_end
                                     ORDER BY c.date DESC, c.fiscal_year DESC NULLS LAST, c._ingest_order) AS r
           FROM ends e JOIN c ON e.account IS NOT DISTINCT FROM c.account AND e.line_item IS NOT DISTINCT FROM c.line_item
            AND c.date <= e.month_end)
SELECT account, line_item, month_end, position_amt, source_date FROM ranked WHERE r = 1
"""

CASH_BALANCE_MONTHLY = f"""
WITH per_item AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS period_start_date, fiscal_year, account, line_item,
         arg_max(position_amt, (date, position_amt)) AS amt
  FROM ({SILVER_CASH_BALANCE_HISTORY}) GROUP BY ALL)
SELECT period_start_date, fiscal_year, account, CAST(sum(amt) AS DECIMAL(28,4)) AS position_total,
       CAST(count(*) AS BIGINT) AS line_items
FROM per_item GROUP BY ALL
"""


# -- Raw feed profiles -----------------------------------------------------------

def _repeated(spec: FeedSpec, fields: str, who: str, item: str) -> str:
    return (
        f"SELECT '{spec.name}' AS feed, min(_ingest_order) AS first_order, max(_ingest_order) AS last_order, "
        "CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT _ingested_at) AS BIGINT) AS loads, "
        f"record_date, {who} AS agency_or_account, {item} AS line_item_desc, {spec.raw_amount} AS amount "
        f"FROM {spec.name} GROUP BY {fields} HAVING count(*) >= 2"
    )


_COMMON_RAW = (
    "record_date, record_fiscal_year, record_fiscal_quarter, record_calendar_year, record_calendar_quarter, "
    "record_calendar_month, record_calendar_day, stmt_fiscal_year"
)
_TAIL_RAW = "src_line_nbr, sequence_level_nbr, restmt_flag, footnote"
REPEATED_RECORDS = " UNION ALL ".join([
    _repeated(REVENUES, f"{_COMMON_RAW}, agency_nm, gross_cost_bil_amt, earned_revenue_bil_amt, net_cost_bil_amt, {_TAIL_RAW}",
              "agency_nm", "NULL"),
    _repeated(OUTLAYS, f"{_COMMON_RAW}, account_desc, line_item_desc, gross_cost_bil_amt, earned_revenue_bil_amt, "
              f"consolidated_bil_amt, {_TAIL_RAW}", "account_desc", "line_item_desc"),
    _repeated(CASH_BALANCE, f"{_COMMON_RAW}, account_desc, line_item_desc, prior_position_bil_amt, position_bil_amt, "
              f"{_TAIL_RAW}", "account_desc", "line_item_desc"),
])


def _restated(spec: FeedSpec, who: str, item: str) -> str:
    keys = ", ".join(spec.history_keys)
    amt = spec.amount_column
    return (
        f"SELECT '{spec.name}' AS feed, date, fiscal_year, {who} AS agency_or_account, {item} AS line_item, "
        f"arg_min({amt}, _ingest_order) AS first_amount, arg_max({amt}, _ingest_order) AS latest_amount, "
        f"CAST(count(DISTINCT {amt}) AS BIGINT) AS versions, arg_min(_ingested_at, _ingest_order) AS first_loaded, "
        f"arg_max(_ingested_at, _ingest_order) AS latest_loaded FROM ({_complete(spec)}) GROUP BY {keys} "
        f"HAVING count(DISTINCT {amt}) >= 2"
    )


RESTATED_AMOUNTS = " UNION ALL ".join([
    _restated(REVENUES, "agency_name", "NULL"),
    _restated(OUTLAYS, "account", "line_item"),
    _restated(CASH_BALANCE, "account", "line_item"),
])


def _late(name: str) -> str:
    d = _date("record_date")
    lm = "date_trunc('month', CAST(timezone('UTC', _ingested_at) AS DATE))"
    return (
        f"SELECT '{name}' AS feed, _ingested_at, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE d >= lm - INTERVAL 1 MONTH) AS BIGINT) AS on_time, "
        f"CAST(count(*) FILTER (WHERE d < lm - INTERVAL 1 MONTH) AS BIGINT) AS late, "
        "CAST(max(CASE WHEN d < lm - INTERVAL 1 MONTH THEN (year(lm) * 12 + month(lm)) - (year(d) * 12 + month(d)) END) "
        "AS INTEGER) AS max_lag_months "
        f"FROM (SELECT _ingested_at, {d} AS d, {lm} AS lm FROM {name}) GROUP BY _ingested_at"
    )


LATE_ARRIVALS = " UNION ALL ".join(_late(n) for n in ("revenues", "outlays", "cash_balance"))


def _mismatch(name: str) -> str:
    return (
        f"SELECT '{name}' AS feed, _ingest_order, date, stmt_year, "
        "CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS BIGINT) AS implied_year, "
        "stmt_year - CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS BIGINT) AS difference "
        f"FROM (SELECT _ingest_order, {_date('record_date')} AS date, {_year('stmt_fiscal_year')} AS stmt_year FROM {name}) "
        "WHERE date IS NOT NULL AND stmt_year IS NOT NULL "
        "AND stmt_year <> year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END"
    )


FISCAL_YEAR_MISMATCH = " UNION ALL ".join(_mismatch(n) for n in ("revenues", "outlays", "cash_balance"))


def _parse_failures(name: str, columns: list[str]) -> str:
    unions = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw_value FROM {name} WHERE {c} IS NOT NULL"
                                for c in columns)
    return (
        f"SELECT '{name}' AS feed, column_name, raw_value, CAST(count(*) AS BIGINT) AS rows, "
        "CAST(count(*) AS DOUBLE) / CAST(any_value(n) AS DOUBLE) AS share "
        f"FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS n FROM ({unions})) "
        f"WHERE ({_amount('raw_value')}) IS NULL GROUP BY column_name, raw_value"
    )


AMOUNT_PARSE_FAILURES = " UNION ALL ".join([
    _parse_failures("revenues", ["gross_cost_bil_amt", "earned_revenue_bil_amt", "net_cost_bil_amt"]),
    _parse_failures("outlays", ["gross_cost_bil_amt", "earned_revenue_bil_amt", "consolidated_bil_amt"]),
    _parse_failures("cash_balance", ["prior_position_bil_amt", "position_bil_amt"]),
])


def _lineage_summary(name: str) -> str:
    d = _date("record_date")
    return (
        f"SELECT '{name}' AS feed, _ingested_at, _source, CAST(count(*) AS BIGINT) AS rows, min(_ingest_order) AS min_order, "
        f"max(_ingest_order) AS max_order, min({d}) AS min_date, max({d}) AS max_date, "
        f"CAST(count(*) FILTER (WHERE restmt_flag = 'Y') AS BIGINT) AS restated FROM {name} GROUP BY _ingested_at, _source"
    )


LOAD_LINEAGE_SUMMARY = " UNION ALL ".join(_lineage_summary(n) for n in ("revenues", "outlays", "cash_balance"))


def _conflicts(spec: FeedSpec) -> str:
    return (
        f"SELECT '{spec.name}' AS feed, line_item, list_sort(list(DISTINCT account)) AS accounts, "
        "CAST(count(*) AS BIGINT) AS rows, arg_min(account, _ingest_order) AS kept_account "
        f"FROM ({_complete(spec)}) WHERE line_item IS NOT NULL GROUP BY line_item HAVING count(DISTINCT account) >= 2"
    )


LINE_ITEM_ACCOUNT_CONFLICTS = f"{_conflicts(OUTLAYS)} UNION ALL {_conflicts(CASH_BALANCE)}"


def _rejected(spec: FeedSpec) -> str:
    keys = spec.parity_keys
    cond = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    missing = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in spec.required)
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM k.{k}" for k in keys)
    return (
        f"SELECT * FROM (WITH c AS ({_conformed(spec)}), "
        f"k AS (SELECT {', '.join(keys)}, min(_ingest_order) AS kept FROM c WHERE {cond} GROUP BY ALL) "
        f"SELECT '{spec.name}' AS table_name, _ingest_order, 'incomplete' AS reason, "
        f"list_filter([{missing}], lambda x: x IS NOT NULL) AS missing_fields, NULL::BIGINT AS kept_order, "
        f"{spec.raw_amount} AS raw_amount FROM c WHERE NOT ({cond}) "
        f"UNION ALL SELECT '{spec.name}', c._ingest_order, 'duplicate', []::VARCHAR[], k.kept, c.{spec.raw_amount} "
        f"FROM c JOIN k ON {on} WHERE {' AND '.join('c.' + x for x in cond.split(' AND '))} AND c._ingest_order <> k.kept)"
    )


REJECTED_ROWS = " UNION ALL ".join(_rejected(s) for s in (REVENUES, OUTLAYS, CASH_BALANCE))


# -- Robust statistics --------------------------------------------------------------

AMOUNT_OUTLIERS = f"""
WITH s AS ({SILVER_OUTLAYS_HISTORY}),
m AS (SELECT account, line_item, median(CAST(consol_cost AS DOUBLE)) AS median FROM s GROUP BY ALL HAVING count(*) >= 5),
r AS (SELECT s.account, s.line_item, s.date, s.fiscal_year, s.consol_cost, m.median FROM s JOIN m
      ON s.account IS NOT DISTINCT FROM m.account AND s.line_item IS NOT DISTINCT FROM m.line_item),
d AS (SELECT account, line_item, median(abs(CAST(consol_cost AS DOUBLE) - median)) AS mad FROM r GROUP BY ALL),
z AS (SELECT r.*, d.mad, CASE WHEN d.mad <> 0 THEN (CAST(r.consol_cost AS DOUBLE) - r.median) / (1.4826 * d.mad) END AS z
      FROM r JOIN d ON r.account IS NOT DISTINCT FROM d.account AND r.line_item IS NOT DISTINCT FROM d.line_item)
SELECT account, line_item, date, fiscal_year, consol_cost, median, mad, z FROM z WHERE abs(z) > 3.5
"""


# -- Saved pages -------------------------------------------------------------------

LANDED_PAGE_AUDIT = """
WITH cfg AS (SELECT feed, endpoint, unnest(fiscal_years) AS fiscal_year FROM feed_config),
p AS (
  SELECT c.feed, a.*,
         coalesce(a.http_status = 200 AND CASE WHEN json_valid(a.body) THEN json_type(a.body) = 'OBJECT'
              AND json_type(a.body, '$.data') = 'ARRAY' END, false) AS good
  FROM api_pages a JOIN cfg c ON a.endpoint = c.endpoint AND a.fiscal_year = c.fiscal_year),
agg AS (
  SELECT feed, fiscal_year, count(*) AS fetches, count(*) FILTER (WHERE http_status <> 200) AS failed_fetches,
         count(*) FILTER (WHERE http_status = 200 AND NOT good) AS bad_bodies,
         count(DISTINCT page_number) FILTER (WHERE good) AS pages_present,
         max(CASE WHEN good THEN TRY_CAST(json_extract(body, '$.meta."total-pages"') AS BIGINT) END) AS total_pages
  FROM p GROUP BY feed, fiscal_year),
in_range AS (
  SELECT p.feed, p.fiscal_year, count(DISTINCT p.page_number) AS n
  FROM p JOIN agg ON p.feed = agg.feed AND p.fiscal_year = agg.fiscal_year
  WHERE p.good AND p.page_number BETWEEN 1 AND agg.total_pages GROUP BY p.feed, p.fiscal_year),
sel AS (
  SELECT * FROM p WHERE good
  QUALIFY row_number() OVER (PARTITION BY endpoint, fiscal_year, page_number ORDER BY fetched_at DESC, fetch_id DESC) = 1),
s AS (
  SELECT feed, fiscal_year, sum(json_array_length(body, '$.data')) AS records,
         count(*) FILTER (WHERE json_array_length(body, '$.data') = 0) AS empty_pages
  FROM sel GROUP BY feed, fiscal_year)
SELECT c.feed, c.fiscal_year,
       CAST(coalesce(agg.fetches, 0) AS BIGINT) AS fetches, CAST(coalesce(agg.failed_fetches, 0) AS BIGINT) AS failed_fetches,
       CAST(coalesce(agg.bad_bodies, 0) AS BIGINT) AS bad_bodies, CAST(coalesce(agg.pages_present, 0) AS BIGINT) AS pages_present,
       agg.total_pages,
       CAST(CASE WHEN agg.total_pages IS NULL THEN 0 ELSE greatest(agg.total_pages - coalesce(in_range.n, 0), 0) END AS BIGINT)
         AS missing_pages,
       CAST(coalesce(s.records, 0) AS BIGINT) AS records, CAST(coalesce(s.empty_pages, 0) AS BIGINT) AS empty_pages
FROM cfg c
LEFT JOIN agg ON c.feed = agg.feed AND c.fiscal_year = agg.fiscal_year
LEFT JOIN in_range ON c.feed = in_range.feed AND c.fiscal_year = in_range.fiscal_year
LEFT JOIN s ON c.feed = s.feed AND c.fiscal_year = s.fiscal_year
"""

_RECORD_FIELDS = ", ".join(
    f"json_extract_string(rec, '$.{c}') AS {c}"
    for c in ("record_date", "record_fiscal_year", "stmt_fiscal_year", "agency_nm", "account_desc", "line_item_desc")
)
BRONZE_INGEST = f"""
WITH cfg AS (SELECT feed, endpoint, amount_field, unnest(fiscal_years) AS fiscal_year FROM feed_config),
sel AS (
  SELECT c.feed, c.amount_field, a.fiscal_year, a.page_number, a.body
  FROM api_pages a JOIN cfg c ON a.endpoint = c.endpoint AND a.fiscal_year = c.fiscal_year
  WHERE a.http_status = 200
  QUALIFY row_number() OVER (PARTITION BY a.endpoint, a.fiscal_year, a.page_number
                             ORDER BY a.fetched_at DESC, a.fetch_id DESC) = 1),
r AS (
  SELECT feed, amount_field, fiscal_year, page_number, unnest(json_extract(body, '$.data[*]')) AS rec,
         generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS pos
  FROM sel)
SELECT feed, fiscal_year AS fiscal_year_requested, page_number, CAST(pos AS INTEGER) AS record_pos, {_RECORD_FIELDS},
       json_extract_string(rec, '$.' || amount_field) AS amount,
       json_extract_string(rec, '$.src_line_nbr') AS src_line_nbr, json_extract_string(rec, '$.restmt_flag') AS restmt_flag,
       (SELECT max(fetched_at) FROM api_pages) AS _ingested_at, 'statements_api' AS _source
FROM r
"""

RECORD_KEY_DISCOVERY = """
WITH cfg AS (SELECT feed, endpoint, unnest(fiscal_years) AS fiscal_year FROM feed_config),
sel AS (
  SELECT c.feed, a.fiscal_year, a.page_number, a.body
  FROM api_pages a JOIN cfg c ON a.endpoint = c.endpoint AND a.fiscal_year = c.fiscal_year
  WHERE a.http_status = 200
  QUALIFY row_number() OVER (PARTITION BY a.endpoint, a.fiscal_year, a.page_number
                             ORDER BY a.fetched_at DESC, a.fetch_id DESC) = 1),
good AS (
  SELECT * FROM sel
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' END,
                 false)),
r AS (SELECT feed, fiscal_year, page_number, unnest(json_extract(body, '$.data[*]')) AS rec FROM good),
k AS (SELECT feed, fiscal_year, page_number, rec, unnest(json_keys(rec)) AS record_key FROM r),
t AS (SELECT *, json_type(rec, '$."' || record_key || '"') AS kind FROM k),
total AS (SELECT feed, count(*) AS total_records FROM r GROUP BY feed)
SELECT t.feed, record_key, CAST(count(*) AS BIGINT) AS records_with_key,
       CAST(count(*) FILTER (WHERE kind = 'NULL') AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE kind NOT IN ('VARCHAR', 'NULL')) AS BIGINT) AS non_text_values,
       min({'y': fiscal_year, 'p': page_number}).y AS first_fiscal_year,
       CAST(min({'y': fiscal_year, 'p': page_number}).p AS INTEGER) AS first_page,
       CAST(any_value(total.total_records) AS BIGINT) AS total_records
FROM t JOIN total ON t.feed = total.feed GROUP BY t.feed, record_key
"""


# -- Incremental and streaming results (final state over the whole input) ---------

INCREMENTAL_SILVER_MERGE = SILVER_REVENUES_HISTORY
STREAMING_OUTLAYS_ROLLUP = INT_OUTLAYS_BY_CATEGORY_HISTORY

LATEST_RESTATED_REVENUES = f"""
SELECT _ingested_at, _source, date, fiscal_year, agency_name, net_cost, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY date, fiscal_year, agency_name ORDER BY _ingest_order DESC) AS pick,
         CAST(count(*) OVER (PARTITION BY date, fiscal_year, agency_name) AS BIGINT) AS versions
  FROM ({_complete(REVENUES)}))
WHERE pick = 1
"""

RESTATEMENT_VERSIONS = f"""
WITH r AS (
  SELECT date, fiscal_year, agency_name, net_cost, _ingest_order, _ingested_at,
         CASE WHEN lag(net_cost) OVER w IS NULL OR lag(net_cost) OVER w <> net_cost THEN 1 ELSE 0 END AS start
  FROM ({_complete(REVENUES)}) WINDOW w AS (PARTITION BY date, fiscal_year, agency_name ORDER BY _ingest_order)),
v AS (
  SELECT *, sum(start) OVER (PARTITION BY date, fiscal_year, agency_name ORDER BY _ingest_order) AS version FROM r)
SELECT date, fiscal_year, agency_name, CAST(version AS INTEGER) AS version, net_cost, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY date, fiscal_year, agency_name ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY date, fiscal_year, agency_name ORDER BY version) IS NULL AS is_current
FROM v WHERE start = 1
"""

STREAMING_MONTHLY_NET_COST = f"""
WITH k AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS period_start_date,
         epoch_us(_ingested_at) > epoch_us(CAST(CAST(date_trunc('month', date) AS DATE) + INTERVAL 1 MONTH AS TIMESTAMPTZ))
                                  + 92 * 86400000000 AS late
  FROM ({SILVER_REVENUES_HISTORY}))
SELECT period_start_date, agency_name, CAST(sum(net_cost) FILTER (WHERE NOT late) AS DECIMAL(28,4)) AS net_cost,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM k GROUP BY period_start_date, agency_name
"""

STREAMING_PAGE_LANDING = f"""
WITH cfg AS (SELECT feed, endpoint, amount_field, unnest(fiscal_years) AS fiscal_year FROM feed_config),
good AS (
  SELECT c.feed, c.amount_field, a.*
  FROM api_pages a JOIN cfg c ON a.endpoint = c.endpoint AND a.fiscal_year = c.fiscal_year
  WHERE a.http_status = 200 AND coalesce(CASE WHEN json_valid(a.body) THEN json_type(a.body) = 'OBJECT'
                                              AND json_type(a.body, '$.data') = 'ARRAY' END, false)
  QUALIFY row_number() OVER (PARTITION BY a.endpoint, a.fiscal_year, a.page_number
                             ORDER BY a.fetched_at DESC, a.fetch_id DESC) = 1),
r AS (
  SELECT feed, amount_field, fiscal_year, page_number, fetched_at, unnest(json_extract(body, '$.data[*]')) AS rec,
         generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS pos
  FROM good)
SELECT feed, fiscal_year AS fiscal_year_requested, page_number, CAST(pos AS INTEGER) AS record_pos, {_RECORD_FIELDS},
       json_extract_string(rec, '$.' || amount_field) AS amount,
       json_extract_string(rec, '$.src_line_nbr') AS src_line_nbr, json_extract_string(rec, '$.restmt_flag') AS restmt_flag,
       fetched_at AS _ingested_at, 'statements_api' AS _source
FROM r
"""

APPROX_TOP_LINE_ITEMS = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, line_item) AS INTEGER) AS rank, line_item, CAST(n AS BIGINT) AS approx_rows
FROM (SELECT {_strip('line_item_desc')} AS line_item, count(*) AS n FROM outlays
      WHERE line_item_desc IS NOT NULL GROUP BY 1)
ORDER BY n DESC, line_item LIMIT 20
"""


# -- Model checks ---------------------------------------------------------------------

_MODEL_SQL = {
    "stg_revenues": STG_REVENUES,
    "stg_outlays": STG_OUTLAYS,
    "stg_cash_balance": STG_CASH_BALANCE,
    "int_revenues_monthly": INT_REVENUES_MONTHLY,
    "int_outlays_by_category": INT_OUTLAYS_BY_CATEGORY,
    "dim_fiscal_period": DIM_FISCAL_PERIOD,
    "fct_revenue": FCT_REVENUE,
    "fct_outlays": FCT_OUTLAYS,
}
# The declared not-null checks per model, in declaration order.
_NOT_NULL_CHECKS = {
    "stg_revenues": ["cost_date", "us_department_name", "fiscal_year"],
    "stg_outlays": ["operations_date", "account_name", "fiscal_year"],
    "stg_cash_balance": ["cash_balance_date", "account_name", "fiscal_year"],
    "int_revenues_monthly": ["period_start_date", "us_department_name"],
    "int_outlays_by_category": ["period_start_date", "account_name"],
    "dim_fiscal_period": ["period_id", "period_start_date", "fiscal_year_label", "fiscal_quarter_label"],
    "fct_revenue": ["period_id", "us_department_name"],
    "fct_outlays": ["period_id", "account_name"],
}
_CHECKS = [
    f"SELECT '{m}' AS model, 'not_null' AS \"check\", '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM ({_MODEL_SQL[m]})"
    for m, cols in _NOT_NULL_CHECKS.items() for c in cols
] + [
    "SELECT 'dim_fiscal_period', 'unique', 'period_id', CAST(count(*) AS BIGINT) FROM ("
    f"SELECT period_id FROM ({DIM_FISCAL_PERIOD}) WHERE period_id IS NOT NULL GROUP BY period_id HAVING count(*) > 1)"
]
MODEL_CHECKS = f"SELECT *, violations = 0 AS success FROM ({' UNION ALL '.join(_CHECKS)})"


# -- End-to-end refresh row counts ---------------------------------------------------

_LANDED_KEYS = ("record_date", "stmt_fiscal_year", "agency_nm", "account_desc", "line_item_desc",
                "net_cost_bil_amt", "consolidated_bil_amt", "position_bil_amt")
# Feed tables rebuilt from the pages; the load order packs (year position,
# page, record position) as 20 bits of position under 24 bits of page.
_PAGE_FEEDS = f"""
cfg AS (SELECT feed, endpoint, unnest(fiscal_years) AS fiscal_year,
               generate_subscripts(fiscal_years, 1) - 1 AS year_index FROM feed_config),
sel AS (
  SELECT c.feed, c.year_index, a.page_number, a.body
  FROM api_pages a JOIN cfg c ON a.endpoint = c.endpoint AND a.fiscal_year = c.fiscal_year
  WHERE a.http_status = 200
  QUALIFY row_number() OVER (PARTITION BY a.endpoint, a.fiscal_year, a.page_number
                             ORDER BY a.fetched_at DESC, a.fetch_id DESC) = 1),
recs AS (
  SELECT feed, year_index, page_number, unnest(json_extract(body, '$.data[*]')) AS rec,
         generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS pos FROM sel),
landed AS (
  SELECT feed, CAST(year_index AS BIGINT) * 17592186044416 + CAST(page_number AS BIGINT) * 1048576 + pos AS _ingest_order,
         {", ".join(f"json_extract_string(rec, '$.{k}') AS {k}" for k in _LANDED_KEYS)},
         (SELECT max(fetched_at) FROM api_pages) AS _ingested_at, 'statements_api' AS _source
  FROM recs),
revenues AS (SELECT * FROM landed WHERE feed = 'revenues'),
outlays AS (SELECT * FROM landed WHERE feed = 'outlays'),
cash_balance AS (SELECT * FROM landed WHERE feed = 'cash_balance')"""


def _refresh_counts(silver: tuple[str, str, str], dim: str, facts: tuple[str, str]) -> str:
    parts = [f"SELECT 'bronze_{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
             for t in ("revenues", "outlays", "cash_balance")]
    parts += [f"SELECT 'silver_{t}', CAST(count(*) AS BIGINT) FROM ({q})"
              for t, q in zip(("revenues", "outlays", "cash_balance"), silver)]
    parts += [f"SELECT 'dim_fiscal_period', CAST(count(*) AS BIGINT) FROM ({dim})"]
    parts += [f"SELECT '{n}', CAST(count(*) AS BIGINT) FROM ({q})" for n, q in zip(("fct_revenue", "fct_outlays"), facts)]
    return f"WITH {_PAGE_FEEDS} " + " UNION ALL ".join(parts)


FULL_REFRESH = _refresh_counts((SILVER_REVENUES, SILVER_OUTLAYS, SILVER_CASH_BALANCE), DIM_FISCAL_PERIOD,
                               (FCT_REVENUE, FCT_OUTLAYS))
FULL_REFRESH_HISTORY = _refresh_counts(
    (SILVER_REVENUES_HISTORY, SILVER_OUTLAYS_HISTORY, SILVER_CASH_BALANCE_HISTORY), DIM_FISCAL_PERIOD_HISTORY,
    (FCT_REVENUE_HISTORY, FCT_OUTLAYS_HISTORY))
