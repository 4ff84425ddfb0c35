"""Reference SQL (DuckDB dialect) for the loaded panels, used to test the Spark jobs.

Each constant is a ``WITH p AS (...)`` prefix that reproduces the loaded panel
``P`` from the delivered tables registered as views under their own names; the
per-check reference queries append their ``SELECT`` to it.  The mapping is the
shipped one for the term product TL01 and the revolving product RC01.
"""

from __future__ import annotations


def _month(col: str) -> str:
    return (f"CASE WHEN {col} % 100 BETWEEN 1 AND 12 "
            f"THEN make_date(CAST({col} // 100 AS BIGINT), CAST({col} % 100 AS BIGINT), 1) END")


_COMMON_HEAD = f"""acct_id AS eid,
    {_month("obs_month")} AS rpt_mth,
    dpd AS past_d, cpd AS past_c, coalesce(recovery, 0) AS rcv_amt, balance AS cur_amt,
    perf_lvl1 AS grp1, perf_lvl2 AS grp2,
    coalesce(ind_closed, 0) AS fl_close, coalesce(ind_co, 0) AS fl_wo, coalesce(ind_dft, 0) AS fl_evt,
    coalesce(lag_ind_dft, 0) AS lag_fl_evt, coalesce(new_to_dft, 0) AS new_evt,
    coalesce(lag_ind_co, 0) AS lag_fl_wo, coalesce(new_to_co, 0) AS new_wo,
    score_orig AS sc_orig, score_bhv AS sc_curr, dt_opened AS dt_start"""


def _filter(product: str) -> str:
    return (f"WHERE obs_month IS NULL OR obs_month NOT IN "
            f"(SELECT unnest(excluded_months) FROM products WHERE product_code = '{product}')")


# The loaded term panel P (product TL01).
LOADED_TERM_PANEL_SQL = f"""WITH p AS (
  SELECT {_COMMON_HEAD},
    maturity_dt AS dt_end, ln_term AS tot_term, remaining_term AS rem_term, mob AS mos_bk,
    interest_rate AS ann_rate, ln_value AS face_val, booked_amt AS init_amt,
    coalesce(ind_restructure, 0) AS fl_restr, next_dft_bal AS fwd_amt, mths_to_dft AS mos_to_evt,
    coalesce(ind_excl, 0) AS fl_excl, load_ts
  FROM term_panel
  {_filter("TL01")}
)
"""

# The loaded revolving panel R (product RC01), also named p.
LOADED_REVOLVING_PANEL_SQL = f"""WITH p AS (
  SELECT {_COMMON_HEAD},
    mob AS mos_bk, interest_rate AS ann_rate,
    coalesce(ind_restructure, 0) AS fl_restr, next_dft_bal AS fwd_amt, mths_to_dft AS mos_to_evt,
    credit_limit AS max_lim, coalesce(ind_excl, 0) AS fl_excl, load_ts
  FROM revolving_panel
  {_filter("RC01")}
)
"""

# load_panel for TL01: every loaded row.
LOAD_PANEL_SQL = LOADED_TERM_PANEL_SQL + "SELECT * FROM p"
