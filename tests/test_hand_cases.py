"""Hand-computed cases for thresholds, nulls, ties and ordering rules of the checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelaudit.functions.columns import normalize_month
from panelaudit.operators import workout
from panelaudit.plans import consistency as C
from panelaudit.plans import data_quality as D
from panelaudit.plans import findings as FN
from panelaudit.plans import revolving as R
from panelaudit.plans import term as TM
from panelaudit.plans import tracking as K
from panelaudit.sources.panel import prepare_panel
from panelaudit.sources.tables import Product, Variable
from tests.conftest import make_panel, month


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_month_parsing_integers_and_floats(spark):
    ints = spark.createDataFrame([(202106,), (202113,), (None,)], "m bigint")
    got = [r[0] for r in ints.select(normalize_month("m", T.LongType())).collect()]
    assert got == [dt.date(2021, 6, 1), None, None]
    floats = spark.createDataFrame([(202106.0,), (202113.0,), (None,)], "m double")
    got = [r[0] for r in floats.select(normalize_month("m", T.DoubleType())).collect()]
    assert got == [dt.date(2021, 6, 1), None, None]


def test_excluded_months_keep_rows_without_month(spark):
    raw = spark.createDataFrame([(1, 202112, None), (1, None, None), (1, 202201, 5.0)],
                                "eid bigint, rpt_mth bigint, rcv_amt double")
    prod = Product("X", "term", "t", excluded_months=(202112,))
    out = prepare_panel(raw, prod).orderBy(F.col("rpt_mth").asc_nulls_first()).collect()
    assert [r.rpt_mth for r in out] == [None, dt.date(2022, 1, 1)]
    assert [r.rcv_amt for r in out] == [0.0, 5.0]


def test_nan_is_missing_so_it_never_hits(spark):
    raw = spark.createDataFrame([(1, 202201, float("nan"))], "eid bigint, rpt_mth bigint, ann_rate double")
    panel = prepare_panel(raw, Product("X", "term", "t"))
    assert one(C.extreme_interest(panel)).hits == 0


def test_missing_rate_threshold_is_strict(spark):
    dictionary = {"cur_amt": Variable("cur_amt", "balance", "Value", "float", 0.0, None, None, ("Data",), True)}
    for nulls, fired in ((5, False), (6, True)):
        rows = [{"eid": i, "rpt_mth": month(2022, 1), "cur_amt": None if i < nulls else 1.0} for i in range(100)]
        got = {r.variable: r for r in D.missing_rate(make_panel(spark, rows), dictionary).collect()}
        assert got["cur_amt"].fired is fired


def test_record_count_drop_needs_more_than_ten_percent(spark):
    rows = ([{"eid": i, "rpt_mth": month(2022, 1)} for i in range(100)]
            + [{"eid": i, "rpt_mth": month(2022, 2)} for i in range(90)]
            + [{"eid": i, "rpt_mth": month(2022, 3)} for i in range(80)])
    got = D.record_count_drop(make_panel(spark, rows)).collect()
    assert [r.month for r in got] == [month(2022, 3)]


def test_cycle_mismatch_counts_only_complete_rows(spark):
    pairs = [(0.0, 3.0), (31.0, 1.0), (31.0, 2.0), (None, 1.0)]
    rows = [{"eid": i, "rpt_mth": month(2022, 1), "past_d": d, "past_c": c} for i, (d, c) in enumerate(pairs)]
    r = one(C.cycle_dpd_mismatch(make_panel(spark, rows)))
    assert (r.hits, r.scope_rows) == (1, 3)
    assert r.rate == pytest.approx(1 / 3)


def test_closure_reversal_is_adjacent(spark):
    flags = [0.0, 1.0, 0.0, 0.0]
    rows = [{"eid": 7, "rpt_mth": month(2022, m + 1), "fl_close": f} for m, f in enumerate(flags)]
    got = C.closure_reversal(make_panel(spark, rows)).collect()
    assert [(r.eid, r.reversals, r.first_reversal) for r in got] == [(7, 1, month(2022, 3))]


def test_reversal_within_a_month_uses_load_order(spark):
    # Two deliveries of the same month: closed first, reopened in the later load.
    rows = [{"eid": 1, "rpt_mth": month(2022, 1), "fl_close": 1.0, "load_ts": dt.datetime(2022, 2, 1)},
            {"eid": 1, "rpt_mth": month(2022, 1), "fl_close": 0.0, "load_ts": dt.datetime(2022, 2, 9)},
            {"eid": 1, "rpt_mth": month(2022, 2), "fl_close": 0.0, "load_ts": dt.datetime(2022, 3, 1)}]
    got = C.closure_reversal(make_panel(spark, rows)).collect()
    assert [(r.reversals, r.first_reversal) for r in got] == [(1, month(2022, 1))]


def test_chargeoff_before_open_compares_dates_not_months(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, 3), "fl_wo": 1.0, "dt_start": dt.date(2022, 3, 15)}]
    panel = make_panel(spark, rows)
    assert one(C.chargeoff_before_open(panel)).hits == 1
    assert one(C.opened_after_observation(panel)).hits == 0


def test_null_term_hides_adjacent_change_but_not_growth(spark):
    terms = [12.0, None, 24.0]
    rows = [{"eid": 3, "rpt_mth": month(2022, m + 1), "tot_term": t} for m, t in enumerate(terms)]
    panel = make_panel(spark, rows)
    assert C.unflagged_term_change(panel).count() == 0
    assert [(r.growths, r.first_growth) for r in TM.term_growth(panel).collect()] == [(1, month(2022, 3))]


def test_term_buckets_and_shares(spark):
    rows = [{"eid": i, "rpt_mth": month(2022, 1), "tot_term": t} for i, t in enumerate([-1.0, 0.0, 12.0, 13.0])]
    got = {r.bucket: r for r in TM.term_distribution(make_panel(spark, rows)).collect()}
    assert set(got) == {"0-12", "13-24"}
    assert got["0-12"].share == pytest.approx(0.5)
    assert got["13-24"].share == pytest.approx(0.25)


def test_utilization_buckets_are_right_closed(spark):
    utils = [-0.1, 0.0, 0.1, 1.0, None]
    rows = [{"eid": i, "rpt_mth": month(2022, 1), "max_lim": 100.0, "cur_amt": None if u is None else 100.0 * u}
            for i, u in enumerate(utils)]
    got = {r.bucket: r for r in R.utilization_distribution(make_panel(spark, rows)).collect()}
    assert got["0.0-0.1"].share == pytest.approx(0.4)
    assert got["0.9-1.0"].share == pytest.approx(0.2)
    assert got["0.0-0.1"].nonpositive_share == pytest.approx(0.4)


def test_limit_jumps_skip_nulls_and_handle_zero(spark):
    limits = [0.0, 0.0, 100.0, None, 150.0, 226.0]
    rows = [{"eid": 1, "rpt_mth": month(2022, m + 1), "max_lim": v} for m, v in enumerate(limits)]
    got = R.limit_jumps(make_panel(spark, rows)).collect()
    assert got[0].total_hits == 2
    assert {r.month for r in got if r.hits} == {month(2022, 3), month(2022, 6)}


def test_last_state_skips_nulls_per_column(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, 1), "cur_amt": 7.0, "past_d": 0.0},
            {"eid": 1, "rpt_mth": month(2022, 2), "cur_amt": None, "past_d": 30.0}]
    r = one(K.last_state(make_panel(spark, rows)))
    assert (r.cur_amt, r.past_d, r.last_month) == (7.0, 30.0, month(2022, 2))


def test_grace_month_in_censoring_but_not_in_exit_classes(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, m)} for m in (1, 2, 3)] + \
           [{"eid": 2, "rpt_mth": month(2022, m)} for m in (1, 2)]
    panel = make_panel(spark, rows)
    assert one(K.right_censoring(panel)).censored == 0
    classes = {r["class"]: r["count"] for r in K.exit_classification(panel).collect()}
    assert classes == {"Default": 0, "Closed": 0, "Exclusion": 0, "Censored": 1}


def test_attrition_spike_at_exactly_four_percent(spark):
    rows = [{"eid": i, "rpt_mth": month(2022, 1)} for i in range(25)] + \
           [{"eid": i, "rpt_mth": month(2022, 2)} for i in range(24)]
    got = K.attrition_spikes(make_panel(spark, rows)).collect()
    assert [(r.month, r.disappeared, r.active, r.worst) for r in got] == [(month(2022, 1), 1, 25, True)]


def test_post_default_coverage_is_unrounded(spark):
    rows = [{"eid": 1, "rpt_mth": dt.date(2022, 1, 1), "fl_evt": 1.0},
            {"eid": 1, "rpt_mth": dt.date(2023, 1, 1), "fl_evt": 1.0}]
    r = one(K.post_default_coverage(make_panel(spark, rows)))
    assert r.short == 1
    assert r.median_months == pytest.approx(365 / 30.44)


def _overall(df):
    return [r for r in df.collect() if r.cohort is None][0]


def test_workout_discounts_with_each_rows_rate(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, 1), "new_evt": 1.0, "fwd_amt": 1000.0, "ann_rate": 0.12},
            {"eid": 1, "rpt_mth": month(2022, 2), "rcv_amt": 101.0, "ann_rate": 0.12}]
    assert _overall(workout.workout_recovery(make_panel(spark, rows))).mean_rate == pytest.approx(0.1)


def test_workout_null_rate_keeps_only_month_zero(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, 1), "new_evt": 1.0, "fwd_amt": 1000.0, "rcv_amt": 100.0},
            {"eid": 1, "rpt_mth": month(2022, 2), "rcv_amt": 100.0}]
    assert _overall(workout.workout_recovery(make_panel(spark, rows))).mean_rate == pytest.approx(0.1)


def test_workout_repeat_defaults_count_overlap_twice(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, 1), "new_evt": 1.0, "fwd_amt": 1000.0, "ann_rate": 0.0},
            {"eid": 1, "rpt_mth": month(2022, 2), "new_evt": 1.0, "fwd_amt": 900.0, "ann_rate": 0.0},
            {"eid": 1, "rpt_mth": month(2022, 3), "rcv_amt": 100.0, "ann_rate": 0.0}]
    assert _overall(workout.workout_recovery(make_panel(spark, rows))).mean_rate == pytest.approx(0.2)


def test_imputed_recovery_from_balance_reductions(spark):
    balances = [1000.0, 900.0, 950.0, 800.0]
    rows = [{"eid": 1, "rpt_mth": month(2022, m + 1), "cur_amt": b, "ann_rate": 0.0} for m, b in enumerate(balances)]
    rows[0].update({"new_evt": 1.0, "fwd_amt": 1000.0})
    got = _overall(workout.workout_recovery_imputed(make_panel(spark, rows)))
    assert got.mean_rate == pytest.approx(0.25)


def test_imputed_recovery_orders_restated_rows_by_load_time_then_balance(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, 1), "cur_amt": 1000.0, "new_evt": 1.0, "fwd_amt": 1000.0, "ann_rate": 0.0},
            *[{"eid": 1, "rpt_mth": month(2022, 2), "cur_amt": b, "ann_rate": 0.0, "load_ts": dt.datetime(2022, 3, d)}
              for b, d in ((500.0, 9), (900.0, 9), (700.0, 2))]]
    # 1000 -> 700, then the two rows loaded together: 500, 900.
    assert _overall(workout.workout_recovery_imputed(make_panel(spark, rows))).mean_rate == pytest.approx(0.5)


def test_recoveries_of_events_in_one_month_count_each_time(spark):
    first = {"eid": 1, "rpt_mth": month(2022, 1), "cur_amt": 1000.0, "new_evt": 1.0, "fwd_amt": 1000.0, "ann_rate": 0.0}
    rows = [first, {**first, "fwd_amt": 800.0}, {"eid": 1, "rpt_mth": month(2022, 2), "cur_amt": 900.0, "rcv_amt": 100.0, "ann_rate": 0.0},
            {"eid": 1, "rpt_mth": month(2022, 3), "cur_amt": 700.0, "ann_rate": 0.0}]
    panel = make_panel(spark, rows)
    assert _overall(workout.workout_recovery(panel)).mean_rate == pytest.approx(0.2)
    assert _overall(workout.workout_recovery_imputed(panel)).mean_rate == pytest.approx(0.4)  # 2 x 100, and 200 once
    assert _overall(workout.recovery_pattern(panel)).positive == pytest.approx(0.25)


def test_workout_window_months_and_discount(spark):
    rows = [{"eid": 1, "rpt_mth": month(2022, 1), "new_evt": 1.0, "fwd_amt": 500.0, "ann_rate": 0.24}] + \
           [{"eid": 1, "rpt_mth": month(2022 + (m // 12), m % 12 + 1), "ann_rate": 0.24} for m in range(1, 40)]
    got = workout.workout_window(make_panel(spark, rows)).collect()
    assert sorted(r.t for r in got) == list(range(37))
    r6 = [r for r in got if r.t == 6][0]
    assert r6.discount == pytest.approx(1.02 ** 6)


def test_issue_summary_keys_on_joined_tags(spark):
    issues = spark.createDataFrame([("PD, Data", "High"), ("PD", "Low")], "parameter string, impact string")
    got = {r.parameter: r for r in FN.issue_summary(issues).collect()}
    assert set(got) == {"PD, Data", "PD", "Total"}
    assert got["Total"].total == 2


def test_attestation_answers(spark):
    products = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",)], "product_code string")
    # Made-up sign-off answers typed the way people type them (some pasted with tabs, line breaks or non-breaking spaces).
    answers = spark.createDataFrame([
        ("A", "default_definition", "  YES "), ("A", "data_quality", "Yes, confirmed"),
        ("B", "default_definition", ""), ("B", "data_quality", None), ("B", "data_quality", "y"),
        ("C", "default_definition", "yes"), ("C", "default_definition", "yes"), ("C", "data_quality", "yes"),
        ("D", "default_definition", "yes\u00a0"), ("D", "data_quality", "ye s"),
        ("E", "default_definition", "yes\r\n"), ("E", "data_quality", "\u2028\t Yes\u3000\t"),
        ("Z", "default_definition", "no"),
    ], "product_code string, question string, answer string")
    got = {(r.product_code, r.check_id) for r in FN.attestation_findings(answers, products).collect()}
    assert got == {("A", "DQ_ATT"), ("B", "SA0"), ("B", "DQ_ATT"), ("D", "DQ_ATT")}


def test_latest_attestation_prefers_timed_and_later_answers(spark):
    t = dt.datetime
    # Made-up answers: a withdrawn sign-off, an untimed answer, and a tie in time broken by the id.
    answers = spark.createDataFrame([
        (1, "A", "default_definition", "yes", t(2024, 1, 1)), (2, "A", "default_definition", "no", t(2024, 2, 1)),
        (3, "A", "data_quality", "yes", None), (4, "A", "data_quality", "No", t(2023, 1, 1)),
        (5, "B", "default_definition", "no", t(2024, 3, 1)), (6, "B", "default_definition", " Yes", t(2024, 3, 1)),
        (6, "B", "default_definition", " Yes", t(2024, 3, 1)),
    ], "attestation_id bigint, product_code string, question string, answer string, answered_at timestamp")
    got = {(r.product_code, r.question): (r.attestation_id, r.confirmed, r.any_confirmed, r.answers)
           for r in FN.latest_attestations(answers).collect()}
    assert got == {("A", "default_definition"): (2, False, True, 2), ("A", "data_quality"): (4, False, True, 2),
                   ("B", "default_definition"): (6, True, True, 3)}


def test_order_puts_trends_after_their_check(spark):
    rows = [("P", "DQ3_TREND", "rpt_mth"), ("P", "SA1", "sc_orig"), ("P", "DQ3", "rpt_mth"), ("P", "XX1", "a"),
            ("P", "TM2", "dt_end"), ("P", "DQ10", "a"), ("P", "DQ2", "a")]
    df = spark.createDataFrame(rows, "product string, check_id string, variable string").withColumn(
        "month", F.lit(None).cast("date"))
    got = [r.check_id for r in FN.order_findings(df).orderBy("position").collect()]
    assert got == ["DQ2", "DQ3", "DQ3_TREND", "DQ10", "SA1", "TM2", "XX1"]


def test_suspense_share_takes_the_largest_account_and_lowest_id_on_a_tie(spark):
    m1, m2 = month(2024, 1), month(2024, 2)
    panel = make_panel(spark, [
        {"eid": 7, "rpt_mth": m1, "cur_amt": 10.0}, {"eid": 7, "rpt_mth": m2, "cur_amt": None},
        {"eid": 5, "rpt_mth": m1, "cur_amt": 30.0}, {"eid": 5, "rpt_mth": m2, "cur_amt": 20.0},
        {"eid": 9, "rpt_mth": m1, "cur_amt": 60.0}, {"eid": 5, "rpt_mth": None, "cur_amt": 1.0},
        {"eid": 7, "rpt_mth": None, "cur_amt": 1.0},
    ])
    got = {r.month: r for r in D.suspense_share(panel).collect()}
    assert {r.account for r in got.values()} == {5}
    assert (got[m1].rows, got[m1].account_rows, got[m1].balance, got[m1].account_balance) == (3, 1, 100.0, 30.0)
    assert got[m1].row_share == pytest.approx(1 / 3) and got[m1].balance_share == pytest.approx(0.3)
    assert (got[m2].rows, got[m2].account_rows, got[m2].balance_share) == (2, 1, 1.0)
    named = {r.month: r.account_rows for r in D.suspense_share(panel, account=9).collect()}
    assert named == {m1: 1, m2: 0}


def test_late_arrivals_count_months_past_the_usual_lag(spark):
    m1 = month(2024, 1)
    t = dt.datetime
    panel = make_panel(spark, [
        {"eid": 1, "rpt_mth": m1, "load_ts": t(2024, 2, 3)}, {"eid": 2, "rpt_mth": m1, "load_ts": t(2024, 4, 30)},
        {"eid": 3, "rpt_mth": m1, "load_ts": t(2023, 12, 31, 23)}, {"eid": 4, "rpt_mth": m1, "load_ts": None},
        {"eid": 5, "rpt_mth": None, "load_ts": t(2024, 9, 1)},
    ])
    (r,) = D.late_arrivals(panel).collect()
    assert (r.month, r.rows, r.on_time, r.late_rows, r.early_rows, r.unknown_rows, r.max_months_late) == \
        (m1, 4, 1, 1, 1, 1, 2)
    assert r.late_share == pytest.approx(0.25)
    assert D.late_arrivals(panel, expected_lag=0).first().on_time == 0


def test_level_mix_takes_any_number_of_levels(spark):
    from panelaudit.plans.consistency import level_mix

    rows = [{"eid": i, "rpt_mth": month(2021, 1), "grp1": float(i)} for i in range(1001)]
    rows += [{"eid": 1, "rpt_mth": month(2021, 2), "grp1": 5.0}, {"eid": 2, "rpt_mth": month(2021, 3)}]
    got = {(r.month, r.level): r.share for r in level_mix(make_panel(spark, rows)).collect()}
    assert len(got) == 3 * 1001
    assert got[month(2021, 1), 7.0] == 1 / 1001
    assert (got[month(2021, 2), 5.0], got[month(2021, 2), 7.0], got[month(2021, 3), 5.0]) == (1.0, 0.0, 0.0)


def test_products_share_written_tables(spark, tmp_path):
    from panelaudit.plans.runs import write_results

    schema = "product string, check_id string, tags array<string>"
    table = lambda product, n: {"issues": spark.createDataFrame([(product, f"DQ{i}", ["a"]) for i in range(n)], schema)}
    for fmt in ("parquet", "csv"):
        out = str(tmp_path / fmt)
        assert write_results(table("TL01", 3), out, fmt, "TL01").first().rows == 3
        assert write_results(table("RC01", 2), out, fmt, "RC01").first().rows == 2
        assert write_results(table("TL01", 0), out, fmt, "TL01").first().rows == 0  # a clean panel clears its own rows
        left = spark.read.option("header", True).format(fmt).load(out + "/issues/product=RC01")
        assert left.count() == 2
