"""Reference SQL (DuckDB) for the account-tracking checks and the post-default workout."""

from __future__ import annotations

from panelaudit.plans.rules_sql import ratio
from panelaudit.sources.panel_sql import LOADED_TERM_PANEL_SQL as P

_LAST = ("past_d", "cur_amt", "sc_orig", "sc_curr", "fl_close", "fl_wo", "fl_evt", "grp1")

_LAST_STATE = P + f"""
, d AS (SELECT * FROM p WHERE rpt_mth IS NOT NULL),
a AS (SELECT eid, max(rpt_mth) AS last_month,
        {", ".join(f"arg_max({c}, {{'m': rpt_mth, 't': load_ts}}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _LAST)}
      FROM d GROUP BY eid),
ls AS (SELECT a.*, coalesce(fl_close = 1, false) OR coalesce(fl_wo = 1, false) OR coalesce(fl_evt = 1, false)
                   AS terminal,
              (SELECT max(rpt_mth) FROM d) AS latest
       FROM a),
last_state AS (SELECT eid, last_month, {", ".join(_LAST)}, terminal,
                      last_month < latest - INTERVAL 1 MONTH AND NOT terminal AS censored, latest
               FROM ls)
"""

LAST_STATE_SQL = _LAST_STATE + f"SELECT eid, last_month, {', '.join(_LAST)}, terminal, censored FROM last_state"

RIGHT_CENSORING_SQL = _LAST_STATE + f"""
SELECT CAST(count_if(censored) AS BIGINT) AS censored, CAST(count(*) AS BIGINT) AS accounts,
       {ratio("count_if(censored)", "count(*)")} AS rate, count_if(censored) > 0 AS fired
FROM last_state"""

_ATTRITION = P + f"""
, d AS (SELECT * FROM p WHERE rpt_mth IS NOT NULL),
months AS (SELECT rpt_mth, lead(rpt_mth) OVER (ORDER BY rpt_mth) AS next_month
           FROM (SELECT DISTINCT rpt_mth FROM d)),
present AS (SELECT DISTINCT eid, rpt_mth FROM d),
gone AS (SELECT d.rpt_mth, count(*) AS disappeared
         FROM d JOIN months m ON m.rpt_mth = d.rpt_mth
         WHERE m.next_month IS NOT NULL
           AND NOT (coalesce(d.fl_close = 1, false) OR coalesce(d.fl_wo = 1, false) OR coalesce(d.fl_evt = 1, false))
           AND NOT EXISTS (SELECT 1 FROM present x WHERE x.eid = d.eid AND x.rpt_mth = m.next_month)
         GROUP BY d.rpt_mth),
active AS (SELECT rpt_mth, count(DISTINCT eid) AS active FROM d GROUP BY rpt_mth),
trend AS (SELECT m.rpt_mth AS month, CAST(coalesce(g.disappeared, 0) AS BIGINT) AS disappeared,
                 CAST(a.active AS BIGINT) AS active, {ratio("coalesce(g.disappeared, 0)", "a.active")} AS rate
          FROM months m JOIN active a ON a.rpt_mth = m.rpt_mth LEFT JOIN gone g ON g.rpt_mth = m.rpt_mth
          WHERE m.next_month IS NOT NULL)
"""

ATTRITION_TREND_SQL = _ATTRITION + """
SELECT month, disappeared, active, rate, CAST(sum(disappeared) OVER () AS BIGINT) AS total,
       avg(round(rate, 4)) OVER () AS mean_rate
FROM trend"""

ATTRITION_SPIKES_SQL = _ATTRITION + """
SELECT month, disappeared, active, rate, row_number() OVER (ORDER BY rate DESC, month) = 1 AS worst
FROM trend WHERE rate >= 0.04"""

SINGLE_RECORD_ACCOUNTS_SQL = P + f"""
, a AS (SELECT eid, count(*) AS n FROM p GROUP BY eid)
SELECT CAST(count_if(n = 1) AS BIGINT) AS single, CAST(count(*) AS BIGINT) AS accounts,
       {ratio("count_if(n = 1)", "count(*)")} AS rate, count_if(n = 1) > 0 AS fired
FROM a"""

RECORD_GAPS_SQL = P + f"""
, s AS (SELECT eid, date_diff('day', lag(rpt_mth) OVER (PARTITION BY eid ORDER BY rpt_mth, load_ts), rpt_mth)
               / 30.44 > 1.5 AS gap
        FROM p WHERE rpt_mth IS NOT NULL),
g AS (SELECT CAST(count_if(gap) AS BIGINT) AS gaps,
             CAST(count(DISTINCT CASE WHEN gap THEN eid END) AS BIGINT) AS accounts_hit FROM s),
a AS (SELECT CAST(count(DISTINCT eid) AS BIGINT) AS accounts FROM p)
SELECT gaps, accounts_hit, accounts, {ratio("accounts_hit", "accounts")} AS account_rate, gaps > 0 AS fired
FROM g, a"""

INCOMPLETE_MONTHS_SQL = P + f"""
, m AS (SELECT rpt_mth AS month, count(DISTINCT eid) AS accounts FROM p WHERE rpt_mth IS NOT NULL GROUP BY 1),
s AS (SELECT quantile_cont(accounts, 0.5) AS median, count(*) AS k FROM m)
SELECT month, CAST(accounts AS BIGINT) AS accounts, median, {ratio("accounts", "median")} AS ratio
FROM m, s WHERE k >= 3 AND accounts < 0.5 * median"""

CENSORED_PROFILE_SQL = _LAST_STATE + f"""
, l AS (UNPIVOT (SELECT censored, past_d, cur_amt, sc_orig, sc_curr FROM last_state)
        ON past_d, cur_amt, sc_orig, sc_curr INTO NAME variable VALUE v),
g AS (SELECT variable, avg(v) FILTER (WHERE censored) AS censored_mean, avg(v) FILTER (WHERE NOT censored) AS other_mean,
             count(v) FILTER (WHERE censored) AS censored_accounts,
             count(v) FILTER (WHERE NOT censored) AS other_accounts
      FROM l GROUP BY variable)
SELECT variable, censored_mean, other_mean,
       CASE WHEN other_mean <> 0 THEN (censored_mean - other_mean) / other_mean * 100 END AS diff_pct,
       CAST(censored_accounts AS BIGINT) AS censored_accounts, CAST(other_accounts AS BIGINT) AS other_accounts
FROM g WHERE censored_accounts >= 10 AND other_accounts >= 10"""

LEFT_CENSORING_SQL = P + f"""
, f AS (SELECT min(rpt_mth) AS first FROM p),
a AS (SELECT count(DISTINCT eid) FILTER (WHERE dt_start < (SELECT first FROM f)) AS hit,
             count(DISTINCT eid) AS accounts FROM p)
SELECT CAST(hit AS BIGINT) AS accounts_hit, CAST(accounts AS BIGINT) AS accounts,
       {ratio("hit", "accounts")} AS rate, hit > 0 AS fired
FROM a"""

POST_DEFAULT_COVERAGE_SQL = P + f"""
, a AS (SELECT eid, min(rpt_mth) FILTER (WHERE fl_evt = 1) AS first_default, max(rpt_mth) AS last_month
        FROM p WHERE rpt_mth IS NOT NULL GROUP BY eid),
d AS (SELECT date_diff('day', first_default, last_month) / 30.44 AS months FROM a WHERE first_default IS NOT NULL)
SELECT CAST(count_if(months < 12) AS BIGINT) AS short, CAST(count(*) AS BIGINT) AS defaulted,
       {ratio("count_if(months < 12)", "count(*)")} AS rate, quantile_cont(months, 0.5) AS median_months
FROM d"""

EXIT_CLASSIFICATION_SQL = _LAST_STATE + """
, e AS (SELECT CASE WHEN fl_evt = 1 THEN 'Default' WHEN fl_close = 1 THEN 'Closed'
                    WHEN grp1 = 3 THEN 'Exclusion' ELSE 'Censored' END AS class
        FROM last_state WHERE last_month < latest),
c AS (SELECT * FROM (VALUES ('Default'), ('Closed'), ('Exclusion'), ('Censored')) t(class))
SELECT c.class, CAST(count(e.class) AS BIGINT) AS count,
       CASE WHEN (SELECT count(*) FROM e) = 0 THEN 0.0
            ELSE CAST(count(e.class) AS DOUBLE) / (SELECT count(*) FROM e) END AS share
FROM c LEFT JOIN e ON e.class = c.class GROUP BY c.class"""

_WORKOUT = P + """
, ev AS (SELECT eid, rpt_mth AS dft_month, fwd_amt AS dft_bal, load_ts AS ev_ts
         FROM p WHERE rpt_mth IS NOT NULL AND new_evt = 1 AND fwd_amt > 0),
w0 AS (SELECT ev.eid, ev.dft_month, ev.dft_bal, ev.ev_ts, r.rpt_mth AS month, r.load_ts AS row_ts,
              CAST(round(date_diff('day', ev.dft_month, r.rpt_mth) / 30.44) AS INTEGER) AS t,
              r.ann_rate, r.rcv_amt, r.cur_amt
       FROM ev JOIN p r ON r.eid = ev.eid AND r.rpt_mth >= ev.dft_month),
w AS (SELECT *, CASE WHEN t = 0 THEN 1.0 WHEN ann_rate IS NULL THEN NULL
                     ELSE pow(1 + greatest(ann_rate, 0) / 12, t) END AS discount
      FROM w0 WHERE t BETWEEN 0 AND 36)
"""

WORKOUT_WINDOW_SQL = _WORKOUT + """
SELECT eid, dft_month, dft_bal, month, t, discount, rcv_amt, cur_amt FROM w"""


def _recovery_summary(cash: str) -> str:
    return f"""
, acct AS (SELECT eid, sum({cash} / discount) FILTER (WHERE discount IS NOT NULL) AS pv,
                  min({{'dft_month': dft_month, 'ev_ts': ev_ts, 'dft_bal': dft_bal}}) AS first FROM wc GROUP BY eid),
r AS (SELECT eid, first.dft_month AS cohort, pv / first.dft_bal AS rate FROM acct),
k AS (SELECT * FROM r WHERE rate BETWEEN -0.5 AND 2)
SELECT cohort, CAST(count(*) AS BIGINT) AS accounts, avg(rate) AS mean_rate, CAST(NULL AS DOUBLE) AS median_rate,
       CAST(NULL AS DOUBLE) AS p10, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS p90
FROM k GROUP BY cohort
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), avg(rate), quantile_cont(rate, 0.5), quantile_cont(rate, 0.1),
       quantile_cont(rate, 0.25), quantile_cont(rate, 0.75), quantile_cont(rate, 0.9)
FROM k"""


WORKOUT_RECOVERY_SQL = _WORKOUT + ", wc AS (SELECT * FROM w)" + _recovery_summary("rcv_amt")

WORKOUT_RECOVERY_IMPUTED_SQL = _WORKOUT + """
, wp AS (SELECT *, lag(cur_amt) OVER (PARTITION BY eid ORDER BY month, dft_month, row_ts NULLS FIRST, cur_amt NULLS FIRST,
                                          rcv_amt NULLS FIRST, ann_rate NULLS FIRST) AS prev
         FROM w),
wc AS (SELECT *, CASE WHEN rcv_amt > 0 THEN rcv_amt ELSE coalesce(greatest(prev - cur_amt, 0), 0) END AS cash
       FROM wp)""" + _recovery_summary("cash")

RECOVERY_PATTERN_SQL = _WORKOUT + """
, acct AS (SELECT eid, avg(CASE WHEN rcv_amt > 0 THEN 1.0 ELSE 0.0 END) AS positive,
                  avg(CASE WHEN rcv_amt IS NULL OR rcv_amt = 0 THEN 1.0 ELSE 0.0 END) AS zero,
                  avg(CASE WHEN rcv_amt < 0 THEN 1.0 ELSE 0.0 END) AS negative,
                  min({'dft_month': dft_month, 'ev_ts': ev_ts, 'dft_bal': dft_bal}).dft_month AS cohort
           FROM w GROUP BY eid)
SELECT cohort, avg(positive) AS positive, avg(zero) AS zero, avg(negative) AS negative,
       CAST(count(*) AS BIGINT) AS accounts FROM acct GROUP BY cohort
UNION ALL
SELECT NULL, avg(positive), avg(zero), avg(negative), CAST(count(*) AS BIGINT) FROM acct"""
