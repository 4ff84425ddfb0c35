"""Reference SQL (DuckDB) for the consistency checks, each stating what its Spark job returns."""

from __future__ import annotations

from panelaudit.plans.rules_sql import null_share_sql, ratio, row_rule_sql, scoped_rule_sql
from panelaudit.sources.panel_sql import LOADED_TERM_PANEL_SQL as P

DPD_MISSING_SQL = P + f"""
, m AS (SELECT rpt_mth AS month, {ratio("count_if(past_d IS NULL)", "count(*)")} AS rate
        FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth),
o AS (SELECT {ratio("count_if(past_d IS NULL)", "count(*)")} AS overall_rate FROM p),
c AS (SELECT month, rate, rate - lag(rate) OVER (ORDER BY month) AS change FROM m)
SELECT month, rate, change, coalesce(abs(change) > 0.10, false) AS jump, overall_rate,
       coalesce(overall_rate > 0.05, false) AS overall_fired
FROM c, o"""

DPD_MISSING_AT_CHARGEOFF_SQL = row_rule_sql(P, "past_d IS NULL AND fl_wo = 1")

REPEAT_DEFAULTS_SQL = P + """
SELECT eid, CAST(count_if(new_evt = 1) AS BIGINT) AS events,
       min(CASE WHEN new_evt = 1 THEN rpt_mth END) AS first_event,
       max(CASE WHEN new_evt = 1 THEN rpt_mth END) AS last_event
FROM p GROUP BY eid HAVING count_if(new_evt = 1) > 1"""

DEFAULT_RATE_TREND_SQL = P + """
SELECT rpt_mth AS month, CAST(count(*) AS BIGINT) AS rows, avg(grp2) AS forward_rate, avg(new_evt) AS new_default_rate
FROM p WHERE grp1 = 0 AND rpt_mth IS NOT NULL GROUP BY rpt_mth"""

CYCLE_DPD_MISMATCH_SQL = scoped_rule_sql(P, "past_d > 0 AND past_c <> ceil(past_d / 30)",
                                         "past_d IS NOT NULL AND past_c IS NOT NULL")

LEVEL_MIX_SQL = P + f"""
, months AS (SELECT rpt_mth AS month, count(grp1) AS known FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth),
levels AS (SELECT DISTINCT grp1 AS level FROM p WHERE grp1 IS NOT NULL),
cells AS (SELECT rpt_mth AS month, grp1 AS level, count(*) AS n FROM p
          WHERE rpt_mth IS NOT NULL AND grp1 IS NOT NULL GROUP BY ALL)
SELECT m.month, l.level, CASE WHEN c.n IS NULL THEN 0.0 ELSE {ratio("c.n", "m.known")} END AS share
FROM months m CROSS JOIN levels l LEFT JOIN cells c ON c.month = m.month AND c.level = l.level"""

FUNCTIONAL_SHARE_SQL = P + f"""
SELECT CAST(count_if(grp1 = 0) AS BIGINT) AS functional, CAST(count(*) AS BIGINT) AS rows,
       {ratio("count_if(grp1 = 0)", "count(*)")} AS rate,
       coalesce({ratio("count_if(grp1 = 0)", "count(*)")} < 0.5, false) AS fired
FROM p"""

OPEN_DATE_MISSING_SQL = null_share_sql(P, "dt_start", 0.01)

OPENED_AFTER_OBSERVATION_SQL = row_rule_sql(P, "date_trunc('month', dt_start) > date_trunc('month', rpt_mth)")

NEGATIVE_AGE_SQL = P + f"""
SELECT CAST(count_if(mos_bk < 0) AS BIGINT) AS hits, {ratio("count_if(mos_bk < 0)", "count(*)")} AS rate,
       count_if(mos_bk < 0) > 0 AS fired
FROM p"""


def _reversal_sql(flag: str) -> str:
    return P + f"""
, s AS (SELECT eid, rpt_mth, {flag} AS f,
          lag({flag}) OVER (PARTITION BY eid ORDER BY rpt_mth, load_ts) AS prev_f
        FROM p WHERE rpt_mth IS NOT NULL)
SELECT eid, CAST(count(*) AS BIGINT) AS reversals, min(rpt_mth) AS first_reversal
FROM s WHERE f = 0 AND prev_f = 1 GROUP BY eid"""


CLOSURE_REVERSAL_SQL = _reversal_sql("fl_close")
CHARGEOFF_REVERSAL_SQL = _reversal_sql("fl_wo")

CLOSED_WITH_BALANCE_SQL = scoped_rule_sql(P, "cur_amt > 0", "fl_close = 1", "closed_rows", accounts_in_scope=False)

CHARGEOFF_AFTER_CLOSURE_SQL = P + """
, a AS (SELECT eid, min(CASE WHEN fl_close = 1 THEN rpt_mth END) AS first_close,
               min(CASE WHEN fl_wo = 1 THEN rpt_mth END) AS first_chargeoff
        FROM p WHERE rpt_mth IS NOT NULL GROUP BY eid)
SELECT eid, first_close, first_chargeoff FROM a WHERE first_chargeoff > first_close"""

CHARGEOFF_NOT_CLOSED_SQL = row_rule_sql(P, "fl_wo = 1 AND fl_close = 0")
CHARGEOFF_BEFORE_OPEN_SQL = row_rule_sql(P, "fl_wo = 1 AND rpt_mth < dt_start")


def _flag_trend_sql(flag: str) -> str:
    return P + f"""
SELECT rpt_mth AS month, CAST(count({flag}) - coalesce(sum({flag}), 0) AS DOUBLE) AS zeros,
       CAST(coalesce(sum({flag}), 0) AS DOUBLE) AS ones, CAST(count({flag}) AS BIGINT) AS n,
       {ratio(f"coalesce(sum({flag}), 0)", f"count({flag})")} AS rate
FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth"""


CLOSURE_TREND_SQL = _flag_trend_sql("fl_close")
CHARGEOFF_TREND_SQL = _flag_trend_sql("fl_wo")

NEGATIVE_BALANCE_SQL = row_rule_sql(P, "cur_amt < 0")
DELINQUENT_ZERO_BALANCE_SQL = row_rule_sql(P, "cur_amt = 0 AND past_d > 0")
DEFAULT_BALANCE_MISSING_SQL = scoped_rule_sql(P, "cur_amt IS NULL", "fl_evt = 1", "default_rows",
                                              accounts_in_scope=False)

NEGATIVE_RECOVERY_SQL = P + """
, t AS (SELECT CAST(count_if(rcv_amt < 0) AS BIGINT) AS total_hits,
               CAST(count(DISTINCT CASE WHEN rcv_amt < 0 THEN eid END) AS BIGINT) AS accounts_hit,
               CAST(count(DISTINCT eid) AS BIGINT) AS accounts FROM p),
m AS (SELECT rpt_mth AS month, CAST(count(*) AS BIGINT) AS hits FROM p
      WHERE rcv_amt < 0 AND rpt_mth IS NOT NULL GROUP BY rpt_mth)
SELECT month, hits, total_hits, accounts_hit, accounts FROM m, t"""

RECOVERY_TREND_SQL = P + """
SELECT rpt_mth AS month, avg(rcv_amt) AS mean, CAST(coalesce(sum(rcv_amt), 0) AS DOUBLE) AS sum,
       CAST(count(rcv_amt) AS BIGINT) AS n
FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth"""

RECOVERY_WITHOUT_DEFAULT_SQL = row_rule_sql(P, "rcv_amt > 0 AND fl_evt = 0 AND fl_wo = 0")

ZERO_INTEREST_SQL = P + f"""
SELECT CAST(count_if(ann_rate = 0) AS BIGINT) AS hits, CAST(count(ann_rate) AS BIGINT) AS present,
       {ratio("count_if(ann_rate = 0)", "count(ann_rate)")} AS rate, count_if(ann_rate = 0) > 0 AS fired
FROM p"""

EXTREME_INTEREST_SQL = row_rule_sql(P, "(ann_rate > 0.5 OR ann_rate < 0)")

BALANCE_TREND_SQL = P + """
SELECT rpt_mth AS month, CAST(coalesce(sum(cur_amt), 0) AS DOUBLE) AS sum, avg(cur_amt) AS mean,
       quantile_cont(cur_amt, 0.5) AS median
FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth"""

INTEREST_TREND_SQL = P + """
SELECT rpt_mth AS month, avg(ann_rate) AS mean, quantile_cont(ann_rate, 0.5) AS median
FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth"""

LOW_RECOVERY_MONTHS_SQL = P + """
, m AS (SELECT rpt_mth AS month, avg(rcv_amt) AS mean FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth),
s AS (SELECT avg(mean) AS overall_mean, stddev_samp(mean) AS overall_sd, count(mean) AS k FROM m),
z AS (SELECT month, mean, (mean - overall_mean) / overall_sd AS z, overall_mean, overall_sd
      FROM m, s WHERE k >= 6 AND overall_sd > 0)
SELECT month, mean, z, overall_mean, overall_sd, CAST(row_number() OVER (ORDER BY z, month) AS INTEGER) AS rank
FROM z WHERE z < -1.5"""

NEGATIVE_DEFAULT_BALANCE_SQL = row_rule_sql(P, "fwd_amt < 0")

DEFAULT_BALANCE_GAP_SQL = P + f"""
, s AS (SELECT eid, abs(fwd_amt - cur_amt) / greatest(abs(cur_amt), 1) AS gap FROM p
        WHERE new_evt = 1 AND fwd_amt IS NOT NULL AND cur_amt IS NOT NULL)
SELECT CAST(count_if(gap > 0.1) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS scope_rows,
       {ratio("count_if(gap > 0.1)", "count(*)")} AS rate, quantile_cont(gap, 0.5) AS median_gap,
       CAST(count(DISTINCT CASE WHEN gap > 0.1 THEN eid END) AS BIGINT) AS accounts_hit,
       CAST(count(DISTINCT eid) AS BIGINT) AS accounts,
       {ratio("count(DISTINCT CASE WHEN gap > 0.1 THEN eid END)", "count(DISTINCT eid)")} AS account_rate,
       count_if(gap > 0.1) > 0 AS fired
FROM s"""

ZERO_DEFAULT_BALANCE_SQL = row_rule_sql(P, "fwd_amt = 0 AND fl_evt = 1")

TIME_TO_DEFAULT_MISSING_SQL = P + f"""
, d AS (SELECT * FROM p WHERE eid IN (SELECT eid FROM p WHERE new_evt = 1))
SELECT CAST(count_if(mos_to_evt IS NULL) AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS rows,
       {ratio("count_if(mos_to_evt IS NULL)", "count(*)")} AS rate, count_if(mos_to_evt IS NULL) > 0 AS fired
FROM d"""

NEGATIVE_TIME_TO_DEFAULT_SQL = row_rule_sql(P, "mos_to_evt < 0")

TIME_TO_DEFAULT_TREND_SQL = P + """
, v AS (SELECT rpt_mth, mos_to_evt FROM p WHERE mos_to_evt >= 0)
SELECT rpt_mth AS month, avg(mos_to_evt) AS mean, quantile_cont(mos_to_evt, 0.5) AS median,
       CAST(count(*) AS BIGINT) AS n
FROM v WHERE rpt_mth IS NOT NULL AND (SELECT count(*) FROM v) > 100 GROUP BY rpt_mth"""

BALANCE_OVER_LOAN_VALUE_SQL = scoped_rule_sql(
    P, "cur_amt > face_val * CAST(1.1 AS DOUBLE)", "face_val IS NOT NULL AND cur_amt IS NOT NULL AND face_val > 0")


def _value_changes_sql(col: str) -> str:
    return P + f"""
, a AS (SELECT eid, min({col}) AS lo, max({col}) AS hi FROM p GROUP BY eid)
SELECT eid, lo, hi, (hi - lo) / hi AS change FROM a WHERE hi > 0 AND (hi - lo) / hi > 0.001"""


LOAN_VALUE_CHANGES_SQL = _value_changes_sql("face_val")
BOOKED_AMOUNT_CHANGES_SQL = _value_changes_sql("init_amt")

LOAN_VALUE_TREND_SQL = P + """
SELECT rpt_mth AS month, avg(face_val) AS mean, quantile_cont(face_val, 0.5) AS median,
       CAST(count(*) AS BIGINT) AS n
FROM p WHERE face_val > 0 AND rpt_mth IS NOT NULL GROUP BY rpt_mth"""

BOOKED_VS_LOAN_VALUE_SQL = scoped_rule_sql(
    P, "abs(init_amt - face_val) / face_val > 0.01", "init_amt IS NOT NULL AND face_val IS NOT NULL AND face_val > 0",
    accounts_in_scope=False)

RESTRUCTURE_TREND_SQL = P + """
SELECT rpt_mth AS month, avg(fl_restr) AS rate FROM p WHERE rpt_mth IS NOT NULL GROUP BY rpt_mth
UNION ALL
SELECT NULL AS month, avg(fl_restr) AS rate FROM p"""

UNFLAGGED_TERM_CHANGE_SQL = P + """
, s AS (SELECT eid, tot_term, fl_restr,
          lag(tot_term) OVER (PARTITION BY eid ORDER BY rpt_mth, load_ts) AS prev_term
        FROM p WHERE rpt_mth IS NOT NULL),
a AS (SELECT eid, count_if(tot_term <> prev_term) AS changes, max(fl_restr) AS restr FROM s GROUP BY eid)
SELECT eid, CAST(changes AS BIGINT) AS changes, (SELECT CAST(count(DISTINCT eid) AS BIGINT) FROM p) AS accounts
FROM a WHERE changes > 0 AND restr = 0"""
