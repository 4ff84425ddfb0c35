"""Reference SQL (DuckDB) for the term-product and revolving-product checks."""

from __future__ import annotations

from panelaudit.plans.rules_sql import null_share_sql, ratio, row_rule_sql, scoped_rule_sql
from panelaudit.sources.panel_sql import LOADED_REVOLVING_PANEL_SQL as R
from panelaudit.sources.panel_sql import LOADED_TERM_PANEL_SQL as P

MATURITY_MISSING_SQL = null_share_sql(P, "dt_end", 0.05)
MATURITY_BEFORE_OPEN_SQL = row_rule_sql(P, "dt_end < dt_start")
MATURED_BUT_OPEN_SQL = row_rule_sql(P, "grp1 = 0 AND dt_end < rpt_mth AND fl_close = 0")

MATURITY_CHANGES_SQL = P + """
SELECT eid, min(dt_end) AS first_maturity, max(dt_end) AS last_maturity,
       CAST(count(DISTINCT dt_end) AS BIGINT) AS maturities
FROM p GROUP BY eid HAVING min(dt_end) <> max(dt_end) AND count_if(fl_restr = 1) = 0"""

TERM_DISTRIBUTION_SQL = P + f"""
, b AS (SELECT greatest(ceil(tot_term / 12), 1) AS k, count(*) AS n FROM p WHERE tot_term >= 0 GROUP BY 1),
t AS (SELECT count(tot_term) AS known, avg(tot_term) AS row_mean FROM p),
f AS (SELECT avg(first_term) AS account_mean FROM (
        SELECT eid, arg_min(tot_term, {{'n': rpt_mth IS NULL, 'm': rpt_mth, 't': load_ts}}) AS first_term
        FROM p WHERE tot_term IS NOT NULL GROUP BY eid))
SELECT CASE WHEN k = 1 THEN '0' ELSE CAST(CAST(12 * (k - 1) + 1 AS BIGINT) AS VARCHAR) END || '-' ||
         CAST(CAST(12 * k AS BIGINT) AS VARCHAR) AS bucket,
       CAST(n AS BIGINT) AS count, {ratio("n", "known")} AS share, row_mean, account_mean
FROM b, t, f"""

TERM_GROWTH_SQL = P + """
, s AS (SELECT eid, rpt_mth, tot_term, fl_restr,
          last_value(tot_term IGNORE NULLS) OVER (PARTITION BY eid ORDER BY rpt_mth, load_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_term
        FROM p WHERE rpt_mth IS NOT NULL)
SELECT eid, CAST(count(*) AS BIGINT) AS growths, min(rpt_mth) AS first_growth
FROM s WHERE tot_term > prev_term AND fl_restr IS DISTINCT FROM 1 GROUP BY eid"""

NEGATIVE_REMAINING_TERM_SQL = row_rule_sql(P, "rem_term < 0")
TERM_IDENTITY_SQL = scoped_rule_sql(P, "mos_bk + rem_term <> tot_term",
                                    "mos_bk IS NOT NULL AND rem_term IS NOT NULL AND tot_term IS NOT NULL",
                                    "complete_rows", accounts_in_scope=False)
REMAINING_VS_MATURITY_SQL = scoped_rule_sql(
    P, "abs(rem_term - round(date_diff('day', rpt_mth, dt_end) / 30.44)) > 2",
    "rem_term IS NOT NULL AND dt_end IS NOT NULL AND rpt_mth IS NOT NULL", "complete_rows")

LIMIT_MISSING_SQL = R + f"""
SELECT CAST(count_if(max_lim IS NULL) AS BIGINT) AS nulls, {ratio("count_if(max_lim IS NULL)", "count(*)")} AS rate,
       coalesce({ratio("count_if(max_lim IS NULL)", "count(*)")} > 0.01, false) AS fired, false AS absent
FROM p"""

LIMIT_NOT_POSITIVE_SQL = row_rule_sql(R, "max_lim <= 0")

LIMIT_EXTREME_SQL = R + """
, q AS (SELECT quantile_cont(max_lim, 0.999) AS p999, max(max_lim) AS mx FROM p)
SELECT q.p999, CAST((SELECT count(*) FROM p WHERE max_lim > q.p999) AS BIGINT) AS hits, q.mx AS max,
       (SELECT count(*) FROM p WHERE max_lim > q.p999) > 0 AS fired
FROM q"""

UTILIZATION_DISTRIBUTION_SQL = R + f"""
, u AS (SELECT cur_amt / max_lim AS u FROM p WHERE max_lim > 0),
b AS (SELECT CASE WHEN u <= 0.1 THEN '0.0-0.1' WHEN u <= 0.2 THEN '0.1-0.2' WHEN u <= 0.3 THEN '0.2-0.3'
                  WHEN u <= 0.4 THEN '0.3-0.4' WHEN u <= 0.5 THEN '0.4-0.5' WHEN u <= 0.6 THEN '0.5-0.6'
                  WHEN u <= 0.7 THEN '0.6-0.7' WHEN u <= 0.8 THEN '0.7-0.8' WHEN u <= 0.9 THEN '0.8-0.9'
                  WHEN u <= 1.0 THEN '0.9-1.0' ELSE '1.0+' END AS bucket
      FROM u WHERE u >= 0),
s AS (SELECT count(*) AS d, count_if(u > 1) AS over_n, count_if(u <= 0) AS nonpos, avg(u) AS mean,
             quantile_cont(u, 0.5) AS median FROM u)
SELECT bucket, CAST(count(*) AS BIGINT) AS count, {ratio("count(*)", "any_value(d)")} AS share,
       {ratio("any_value(over_n)", "any_value(d)")} AS over_share,
       {ratio("any_value(nonpos)", "any_value(d)")} AS nonpositive_share,
       any_value(mean) AS mean, any_value(median) AS median
FROM b, s GROUP BY bucket"""

LIMIT_JUMPS_SQL = R + """
, s AS (SELECT rpt_mth, max_lim, fl_restr,
          last_value(max_lim IGNORE NULLS) OVER (PARTITION BY eid ORDER BY rpt_mth, load_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM p WHERE rpt_mth IS NOT NULL),
h AS (SELECT rpt_mth, max_lim,
        coalesce(max_lim IS NOT NULL AND fl_restr IS DISTINCT FROM 1 AND
          ((prev = 0 AND max_lim <> 0) OR (prev <> 0 AND abs(max_lim - prev) / abs(prev) > 0.5)), false) AS hit
      FROM s)
SELECT rpt_mth AS month, CAST(count_if(hit) AS BIGINT) AS hits, avg(max_lim) AS mean,
       quantile_cont(max_lim, 0.5) AS median, CAST((SELECT count_if(hit) FROM h) AS BIGINT) AS total_hits
FROM h GROUP BY rpt_mth"""
