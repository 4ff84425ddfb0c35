"""Shared summaries, score tables and evidence of a run, on panels built by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelaudit.operators.summaries import account_maturities, account_summary, by_account, month_summary, monthly
from panelaudit.plans import consistency as C
from panelaudit.plans import data_quality as D
from panelaudit.plans import evidence, registry
from panelaudit.plans import scores as S
from panelaudit.plans import tracking as K
from panelaudit.sources.tables import Variable
from tests.conftest import make_panel, month, normalized

DICTIONARY = {c: Variable(c, f"source_{c}", "Value", "float", 0.0, None, None, (), False)
              for c in ("cur_amt", "rcv_amt", "face_val", "past_d")}


def mixed_panel(spark, seed=5):
    rng = random.Random(seed)
    rows = []
    for eid in [*range(25), None]:
        for m in sorted(rng.sample(range(1, 13), rng.randint(1, 10))):
            rows.append({"eid": eid, "rpt_mth": None if rng.random() < 0.05 else month(2022, m), "cur_amt": rng.choice([None, -5.0, 0.0, 10.0, 250.5]),
                         "past_d": rng.choice([None, 0.0, 31.0]), "rcv_amt": rng.choice([0.0, 0.0, -2.0, 7.0]), "grp1": rng.choice([None, 0.0, 0.0, 1.0, 3.0]),
                         "grp2": rng.choice([None, 0.0, 1.0]), "new_evt": float(rng.random() < 0.2), "fl_close": float(rng.random() < 0.3),
                         "fl_wo": float(rng.random() < 0.2), "face_val": rng.choice([None, 100.0, 100.0, 120.0]), "ann_rate": rng.choice([None, 0.0, 0.1]),
                         "mos_to_evt": rng.choice([None, -1.0, 3.0])})
    return make_panel(spark, rows)


def test_checks_read_summaries_as_they_read_the_panel(spark):
    panel = mixed_panel(spark)
    ids = [s.check_id for s in registry.CHECKS if s.rule is None and s.section not in ("revolving", "score_alignment") and all(c in panel.columns for c in s.needs)]
    shared = registry.shared_summaries(panel, DICTIONARY, ids, {})
    for spec in registry.CHECKS:
        source = registry.READS.get(spec.check_id)
        if spec.check_id in ids and source:
            alone, together = (spec.run(table, DICTIONARY) for table in (panel, shared[source]))
            if spec.check_id == "RS2":  # counts the accounts with a dated row only, which no finding reports
                alone, together = alone.drop("accounts"), together.drop("accounts")
            assert alone.columns == together.columns
            assert normalized(tuple(r) for r in alone.collect()) == normalized(tuple(r) for r in together.collect()), spec.check_id


def test_empty_panel_has_summaries(spark):
    panel = make_panel(spark, [{"eid": 1}]).limit(0)
    months, levels = month_summary(panel, {"cur_amt": 0.0})
    assert months.count() == levels.count() == by_account(panel).count() == monthly(panel).count() == 0
    assert C.functional_share(panel).first().rows == 0
    assert C.balance_trend(panel).count() == K.record_gaps(panel).first().gaps == 0


def test_account_summary_is_aggregated_by_hash(spark):
    panel = mixed_panel(spark)
    rules = evidence.case_rules(panel, DICTIONARY)
    for summary in (account_summary(panel, rules), account_maturities(panel)):
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan
        assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan  # both may sort all rows of a task


def test_last_values_follow_month_and_load_time(spark):
    at = dt.datetime(2022, 3, 5)
    rows = [
        {"eid": 1, "rpt_mth": month(2022, 2), "load_ts": at, "cur_amt": 1.0, "past_d": 5.0},
        {"eid": 1, "rpt_mth": month(2022, 1), "load_ts": at + dt.timedelta(days=400), "cur_amt": 2.0},  # a late correction
        {"eid": 2, "rpt_mth": month(2022, 1), "load_ts": None, "cur_amt": 3.0},
        {"eid": 2, "rpt_mth": month(2022, 1), "load_ts": dt.datetime(1900, 1, 1), "cur_amt": 4.0},
        {"eid": 2, "rpt_mth": None, "load_ts": at, "cur_amt": 5.0},
        {"eid": 3, "rpt_mth": month(2022, 1), "load_ts": None, "cur_amt": 6.0},
        {"eid": 3, "rpt_mth": month(2022, 2), "load_ts": at, "cur_amt": None},
        {"eid": 4, "rpt_mth": month(2022, 1), "load_ts": at, "cur_amt": 7.0},
        {"eid": 4, "rpt_mth": month(2022, 1), "load_ts": at + dt.timedelta(microseconds=1), "cur_amt": 8.0},
        {"eid": None, "rpt_mth": month(2022, 1), "load_ts": at, "cur_amt": 9.0}]
    panel = make_panel(spark, rows)
    want = {1: 1.0, 2: 4.0, 3: 6.0, 4: 8.0, None: 9.0}
    assert {r.eid: r.last_cur_amt for r in by_account(panel, last=["cur_amt"]).collect()} == want
    as_text = panel.withColumn("load_ts", F.col("load_ts").cast("string"))
    assert {r.eid: r.last_cur_amt for r in by_account(as_text, last=["cur_amt"]).collect()} == want


def test_examples_come_from_the_first_accounts_at_fault(spark):
    rows = [{"eid": eid, "rpt_mth": month(2022, m), "cur_amt": -1.0 if (eid or 0) % 3 == 0 else 5.0, "past_d": -2.0 if eid == 29 else 0.0}
            for eid in [None, *range(30)] for m in (1, 2)]
    panel = make_panel(spark, rows)
    accounts = account_summary(panel, evidence.case_rules(panel, DICTIONARY))
    assert evidence.last_example_accounts(accounts, ["LG1", "DQ2_past_d"], 5) == {"LG1": 9, "DQ2_past_d": 29}
    every, bounded = (evidence.example_rows(panel, DICTIONARY, 5, accounts=a) for a in (None, accounts))
    assert every.count() > 0 and normalized(map(tuple, every.collect())) == normalized(map(tuple, bounded.collect()))


def test_extreme_values_have_examples(spark):
    rows = [{"eid": i, "rpt_mth": month(2022, 1), "cur_amt": 100.0 + i % 7} for i in range(300)] + [
        {"eid": 1000 + i, "rpt_mth": month(2022, 2), "cur_amt": 1e6 + i} for i in range(25)]
    panel = make_panel(spark, rows)
    examples = evidence.example_rows(panel, DICTIONARY, outliers=D.outliers_iqr(panel, DICTIONARY)).filter("check_id = 'DQ4'").orderBy("rank").collect()
    assert [(r.variable, r.rank, r.eid) for r in examples] == [("cur_amt", i + 1, 1000 + i) for i in range(20)]


def test_cases_show_the_lowest_account_at_fault(spark):
    rows = [{"eid": e, "rpt_mth": month(2022, m), "cur_amt": -1.0 if e == 7 and m == 2 else 5.0, "max_lim": 1000.0 if e == 4 and m == 3 else 100.0}
            for e in (3, 4, 7, 9) for m in (1, 2, 3, 6) if not (e == 3 and m == 6)]
    cases = defaultdict(set)
    found = evidence.case_histories(make_panel(spark, rows), DICTIONARY).collect()
    for r in found:
        cases[r.check_id].add(r.eid)
    assert cases["LG1"] == cases["DQ2"] == {7} and cases["AT4"] == cases["RV5"] == {4}
    assert {tuple(r.display_columns) for r in found if r.check_id == "LG1"} == {("source_cur_amt", "source_past_d", "fl_evt")}
    assert sum(r.check_id == "LG1" for r in found) == 4  # the whole history


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scores 300 to 499, where lower ones default more often in odd months only."""
    rows = [{"eid": i, "rpt_mth": month(2022, 1 + i % 6), "grp1": 0.0, "mos_bk": 12.0, "sc_curr": 300.0 + i % 200,
             "grp2": float((i % 200 < 100) == (i % 2 == 0) and i % 3 == 0)} for i in range(2400)]
    return make_panel(spark, rows), rows


def test_segment_tables_equal_plain_counts(scored):
    panel, rows = scored
    edges = [300 + 199 * i / 5 for i in range(6)]
    cells = defaultdict(list)
    for r in rows:
        segment = max(sum(e < r["sc_curr"] for e in edges) - 1, 0)
        cells[segment, r["rpt_mth"]].append(r["grp2"])
    want = {k: sum(v) / len(v) for k, v in cells.items()}
    assert {(r.segment, r.month): r.rate for r in S.score_heatmap(panel).collect()} == pytest.approx(want)
    trend = S.segment_default_trend(panel).collect()
    assert {(r.segment, r.month): r.rate for r in trend} == pytest.approx(want)
    assert {r.segment: r.label for r in trend}[0] == "300-339"
    flips = {}
    for low in range(5):
        for high in range(low + 1, 5):
            signs = [(d > 0) - (d < 0) for d in (want[low, month(2022, m)] - want[high, month(2022, m)] for m in range(1, 7))]
            flips[low, high] = sum(a != b for a, b in zip(signs, signs[1:]))
    assert {(r.low, r.high): r.crossings for r in S.segment_crossings(panel).collect()} == flips


def test_busy_day_of_one_account_matches_a_plain_window(spark):
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # else the few rows of a test are put together again
    spark.conf.set(small, "false")
    start = dt.datetime(2023, 2, 1)
    day = [{"eid": 1, "rpt_mth": month(2023, 1), "load_ts": start + dt.timedelta(seconds=i), "fl_close": float(i % 3 == 0)} for i in range(3000)]
    panel = make_panel(spark, day + [{"eid": 2, "rpt_mth": month(2023, 1), "fl_close": 1.0}]).repartition(6)
    seen = C.histories(panel, ("fl_close",))
    assert seen.groupBy(F.spark_partition_id()).count().count() > 1  # no task holds the whole day
    assert [tuple(r)[:2] for r in C.closure_reversal(panel).collect()] == [(1, 1000)]
    spark.conf.unset(small)
