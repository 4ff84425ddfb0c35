"""Reference SQL (DuckDB) for the column-quality checks and the panel profile."""

from __future__ import annotations

from panelaudit.plans.rules_sql import ratio
from panelaudit.sources.panel_sql import LOADED_REVOLVING_PANEL_SQL as R
from panelaudit.sources.panel_sql import LOADED_TERM_PANEL_SQL as P

# Columns of the loaded term panel, in order.
TERM_PANEL_COLUMNS = (
    "eid", "rpt_mth", "past_d", "past_c", "rcv_amt", "cur_amt", "grp1", "grp2", "fl_close", "fl_wo", "fl_evt",
    "lag_fl_evt", "new_evt", "lag_fl_wo", "new_wo", "sc_orig", "sc_curr", "dt_start", "dt_end", "tot_term",
    "rem_term", "mos_bk", "ann_rate", "face_val", "init_amt", "fl_restr", "fwd_amt", "mos_to_evt", "fl_excl",
    "load_ts",
)
# Columns of the loaded revolving panel, in order.
REVOLVING_PANEL_COLUMNS = (
    "eid", "rpt_mth", "past_d", "past_c", "rcv_amt", "cur_amt", "grp1", "grp2", "fl_close", "fl_wo", "fl_evt",
    "lag_fl_evt", "new_evt", "lag_fl_wo", "new_wo", "sc_orig", "sc_curr", "dt_start", "mos_bk", "ann_rate",
    "fl_restr", "fwd_amt", "mos_to_evt", "max_lim", "fl_excl", "load_ts",
)
_NON_NUMERIC = ("eid", "rpt_mth", "dt_start", "dt_end", "load_ts")
_NUMERIC = tuple(c for c in TERM_PANEL_COLUMNS if c not in _NON_NUMERIC)
_PROFILED = tuple(c for c in TERM_PANEL_COLUMNS if c not in ("fwd_amt", "mos_to_evt"))

_null_counts = ", ".join(f"count_if({c} IS NULL) AS {c}" for c in _PROFILED)
_profiled = ", ".join(_PROFILED)

MISSING_RATE_SQL = P + f"""
, w AS (SELECT count(*) AS n_rows, {_null_counts} FROM p),
l AS (UNPIVOT w ON {_profiled} INTO NAME variable VALUE nulls)
SELECT variable, CAST(nulls AS BIGINT) AS nulls, {ratio("nulls", "n_rows")} AS rate,
       coalesce({ratio("nulls", "n_rows")} > 0.05, false) AS fired
FROM l"""

MISSING_MATRIX_SQL = P + f"""
, w AS (SELECT rpt_mth AS month, count(*) AS n_rows, {_null_counts} FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth),
l AS (UNPIVOT w ON {_profiled} INTO NAME variable VALUE nulls)
SELECT variable, month, CAST(n_rows AS BIGINT) AS rows, {ratio("nulls", "n_rows")} AS rate FROM l"""

_numeric_values = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)
_numeric = ", ".join(_NUMERIC)

BELOW_MINIMUM_SQL = P + f"""
, l AS (UNPIVOT (SELECT {_numeric_values} FROM p) ON {_numeric} INTO NAME variable VALUE x),
d AS (SELECT variable, min_value FROM variable_dictionary
      WHERE min_value IS NOT NULL AND min_value >= 0 AND variable IN ({", ".join(f"'{c}'" for c in _NUMERIC)}))
SELECT d.variable, d.min_value, CAST(count_if(l.x < d.min_value) AS BIGINT) AS count,
       {ratio("count_if(l.x < d.min_value)", "(SELECT count(*) FROM p)")} AS rate,
       count_if(l.x < d.min_value) > 0 AS fired
FROM d LEFT JOIN l ON l.variable = d.variable GROUP BY d.variable, d.min_value"""

RECORD_COUNT_TREND_SQL = P + """
SELECT rpt_mth AS month, CAST(count(*) AS BIGINT) AS rows FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth"""

RECORD_COUNT_DROP_SQL = P + f"""
, t AS (SELECT rpt_mth AS month, count(*) AS rows FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth),
s AS (SELECT month, lag(rows) OVER (ORDER BY month) AS prev_rows, rows FROM t)
SELECT month, CAST(prev_rows AS BIGINT) AS prev_rows, CAST(rows AS BIGINT) AS rows,
       {ratio("rows - prev_rows", "prev_rows")} AS change, 'High' AS impact
FROM s WHERE {ratio("rows - prev_rows", "prev_rows")} < -0.10"""

_OUTLIER_VALUES = P + f"""
, l AS (UNPIVOT (SELECT {_numeric_values} FROM p) ON {_numeric} INTO NAME variable VALUE x),
c AS (SELECT variable FROM variable_dictionary
      WHERE var_class NOT IN ('Status', 'Derived', 'ID') AND valid_values IS NULL),
v AS (SELECT l.variable, l.x FROM l JOIN c ON c.variable = l.variable WHERE l.x IS NOT NULL),
n AS (SELECT count(*) AS n_rows FROM p)
"""

OUTLIERS_IQR_SQL = _OUTLIER_VALUES + f"""
, q AS (SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, count(*) AS k
        FROM v GROUP BY variable),
b AS (SELECT variable, q1, q3, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
      FROM q WHERE k >= 10 AND q3 - q1 <> 0)
SELECT b.variable, b.q1, b.q3, b.lower, b.upper,
       CAST(count_if(v.x < b.lower OR v.x > b.upper) AS BIGINT) AS count,
       {ratio("count_if(v.x < b.lower OR v.x > b.upper)", "any_value(n.n_rows)")} AS rate,
       min(v.x) AS min, max(v.x) AS max,
       {ratio("count_if(v.x < b.lower OR v.x > b.upper)", "any_value(n.n_rows)")} >= 0.001 AS fired
FROM b JOIN v ON v.variable = b.variable CROSS JOIN n
GROUP BY b.variable, b.q1, b.q3, b.lower, b.upper"""

OUTLIERS_ZSCORE_SQL = _OUTLIER_VALUES + f"""
, s AS (SELECT variable, avg(x) AS mean, stddev_samp(x) AS sd, count(*) AS k FROM v GROUP BY variable),
b AS (SELECT * FROM s WHERE k >= 10 AND sd <> 0)
SELECT b.variable, b.mean, b.sd, CAST(count_if(abs((v.x - b.mean) / b.sd) > 3) AS BIGINT) AS count,
       {ratio("count_if(abs((v.x - b.mean) / b.sd) > 3)", "any_value(n.n_rows)")} AS rate,
       {ratio("count_if(abs((v.x - b.mean) / b.sd) > 3)", "any_value(n.n_rows)")} >= 0.001 AS fired
FROM b JOIN v ON v.variable = b.variable CROSS JOIN n
GROUP BY b.variable, b.mean, b.sd"""

_series = ("fl_close", "fl_wo", "rcv_amt", "cur_amt", "past_d")
SERIES_ANOMALY_SQL = P + f"""
, w AS (SELECT rpt_mth AS month, {", ".join(f"avg({c}) AS {c}" for c in _series)}
        FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth),
l AS (UNPIVOT w ON {", ".join(_series)} INTO NAME variable VALUE mean),
s AS (SELECT variable, avg(mean) AS m, stddev_samp(mean) AS sd, count(mean) AS k FROM l GROUP BY variable)
SELECT l.variable, l.month, l.mean, (l.mean - s.m) / s.sd AS z
FROM l JOIN s ON s.variable = l.variable
WHERE s.k >= 4 AND s.sd > 0 AND abs((l.mean - s.m) / s.sd) > 2.5"""

def _panel_profile_sql(loaded: str, columns: tuple[str, ...]) -> str:
    names = ", ".join(f"'{c}'" for c in columns)
    return loaded + f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST({len(columns)} AS BIGINT) AS columns,
       CAST(count(DISTINCT rpt_mth) AS BIGINT) AS months, CAST(count(DISTINCT eid) AS BIGINT) AS accounts,
       (SELECT CAST(count(*) AS BIGINT) FROM variable_dictionary WHERE variable IN ({names})) AS mapped,
       (SELECT CAST(count(*) AS BIGINT) FROM variable_dictionary WHERE variable NOT IN ({names})) AS missing,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT eid, rpt_mth FROM p WHERE rpt_mth IS NOT NULL
          GROUP BY eid, rpt_mth HAVING count(*) > 1)) AS duplicate_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS BIGINT) AS duplicate_rows
FROM p"""


def _duplicate_keys_sql(loaded: str) -> str:
    return loaded + """
, k AS (SELECT eid, rpt_mth, count(*) AS rows, min(load_ts) AS first_load, max(load_ts) AS last_load
        FROM p WHERE rpt_mth IS NOT NULL GROUP BY eid, rpt_mth HAVING count(*) >= 2),
d AS (SELECT eid, rpt_mth, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM p) GROUP BY eid, rpt_mth)
SELECT k.eid, k.rpt_mth, CAST(k.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       k.first_load, k.last_load
FROM k JOIN d ON d.eid = k.eid AND d.rpt_mth = k.rpt_mth"""


PANEL_PROFILE_SQL = _panel_profile_sql(P, TERM_PANEL_COLUMNS)
DUPLICATE_KEYS_SQL = _duplicate_keys_sql(P)
REVOLVING_PANEL_PROFILE_SQL = _panel_profile_sql(R, REVOLVING_PANEL_COLUMNS)
REVOLVING_DUPLICATE_KEYS_SQL = _duplicate_keys_sql(R)

# Monthly rows and balance of the account holding the most rows (lowest id on a tie).
SUSPENSE_SHARE_SQL = P + f"""
, s AS (SELECT eid FROM p WHERE eid IS NOT NULL GROUP BY eid ORDER BY count(*) DESC, eid ASC LIMIT 1),
m AS (SELECT rpt_mth AS month, count(*) AS rows,
             count(*) FILTER (WHERE eid = (SELECT eid FROM s)) AS account_rows,
             coalesce(sum(cur_amt), 0) AS balance,
             coalesce(sum(cur_amt) FILTER (WHERE eid = (SELECT eid FROM s)), 0) AS account_balance
      FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth)
SELECT month, (SELECT eid FROM s) AS account, CAST(rows AS BIGINT) AS rows, CAST(account_rows AS BIGINT) AS account_rows,
       {ratio("account_rows", "rows")} AS row_share, CAST(balance AS DOUBLE) AS balance,
       CAST(account_balance AS DOUBLE) AS account_balance, {ratio("account_balance", "balance")} AS balance_share
FROM m"""

# Rows per reported month by months between the reported month and the load month, against a lag of one.
LATE_ARRIVALS_SQL = P + f"""
, d AS (SELECT rpt_mth, (year(load_ts) * 12 + month(load_ts)) - (year(rpt_mth) * 12 + month(rpt_mth)) - 1 AS late_by
        FROM p WHERE rpt_mth IS NOT NULL)
SELECT rpt_mth AS month, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(late_by = 0) AS BIGINT) AS on_time,
       CAST(count_if(late_by > 0) AS BIGINT) AS late_rows, CAST(count_if(late_by < 0) AS BIGINT) AS early_rows,
       CAST(count_if(late_by IS NULL) AS BIGINT) AS unknown_rows,
       {ratio("count_if(late_by > 0)", "count(*)")} AS late_share,
       CAST(max(CASE WHEN late_by > 0 THEN late_by END) AS INT) AS max_months_late
FROM d GROUP BY rpt_mth"""
