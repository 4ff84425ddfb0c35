"""Properties of the general operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelaudit.operators import quantiles
from panelaudit.operators.quantiles import exact_percentiles
from panelaudit.operators.sequence import with_previous
from panelaudit.operators.workout import workout_window
from panelaudit.plans import scores as S
from tests.conftest import make_panel, month, normalized


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("in_one_task", [0, 1_000_000])
def test_exact_percentiles_match_numpy(spark, monkeypatch, seed, in_one_task):
    monkeypatch.setattr(quantiles, "CELLS_IN_ONE_TASK", in_one_task)
    rng = random.Random(seed)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 3, 7, 50, 400])
        pool = [rng.randint(-5, 5) for _ in range(3)] if g % 2 else None
        for _ in range(n):
            v = float(rng.choice(pool)) if pool else rng.uniform(-1e6, 1e6)
            rows.append((g, v))
        rows.append((g, None))
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, [f"q{i}" for i in range(len(probs))]).collect()}
    for g in range(6):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g].n == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-9)


def test_exact_percentiles_with_heavy_ties_and_many_rows(spark):
    # Most values equal (zero balances), so brackets hold ties on both sides.
    df = spark.range(20000).select(F.when(F.col("id") % 10 < 7, F.lit(0.0))
                                   .otherwise(F.col("id").cast("double")).alias("v"))
    got = exact_percentiles(df, [], "v", [0.5, 0.75, 0.9]).first()
    vals = np.array([0.0 if i % 10 < 7 else float(i) for i in range(20000)])
    for p, name in ((0.5, "p0.5"), (0.75, "p0.75"), (0.9, "p0.9")):
        assert got[name] == pytest.approx(float(np.quantile(vals, p)))


def test_previous_value_matches_account_window(spark):
    rng = random.Random(7)
    rows = []
    for eid in range(30):
        hot = eid == 0
        for m in range(1, 13):
            for copy in range(rng.randint(5, 9) if hot else rng.randint(0, 2)):
                rows.append({"eid": eid, "rpt_mth": month(2022, m),
                             "load_ts": dt.datetime(2022, m, 1) + dt.timedelta(hours=copy + rng.random()),
                             "tot_term": rng.choice([None, 12.0, 24.0, 36.0])})
    panel = make_panel(spark, rows).select("eid", "rpt_mth", "load_ts", "tot_term")
    w = Window.partitionBy("eid").orderBy("rpt_mth", "load_ts")
    naive = panel.select("eid", "rpt_mth", "load_ts", "tot_term",
                         F.lag("tot_term").over(w).alias("adj"),
                         F.last("tot_term", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
                         .alias("skip"))
    adj = with_previous(panel, ["tot_term"]).withColumnRenamed("prev_tot_term", "adj2")
    skip = with_previous(panel, ["tot_term"], ignore_nulls=True).withColumnRenamed("prev_tot_term", "skip2")
    joined = (naive.join(adj, ["eid", "rpt_mth", "load_ts"]).join(skip.drop("tot_term"), ["eid", "rpt_mth", "load_ts"]))
    bad = joined.filter(~F.col("adj").eqNullSafe(F.col("adj2")) | ~F.col("skip").eqNullSafe(F.col("skip2")))
    assert joined.count() == len(rows)
    assert bad.count() == 0


def test_tied_scores_share_a_segment(spark):
    rng = random.Random(3)
    rows = [{"eid": i, "rpt_mth": month(2022, 1 + i % 6), "grp1": 0.0, "mos_bk": 12.0, "grp2": float(i % 7 == 0),
             "sc_curr": float(rng.randint(300, 340))} for i in range(2003)]
    seg = S.score_segments(make_panel(spark, rows)).filter(F.col("score_name") == "sc_curr")
    per_score = seg.groupBy("score").agg(F.countDistinct("segment").alias("k")).filter("k > 1")
    assert per_score.count() == 0
    assert seg.count() == 2003


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from panelaudit.plans import consistency as C
    from panelaudit.plans import tracking as K
    from panelaudit.sources.panel import load_panel
    panel = load_panel(spark, sf0001)
    shuffled = panel.repartition(7, F.rand(11))
    for check in (C.closure_reversal, K.attrition_trend, C.balance_trend):
        # Sums of doubles may differ in the last bits with the order of addition.
        a = normalized(tuple(r) for r in check(panel).collect())
        b = normalized(tuple(r) for r in check(shuffled).collect())
        assert a == b, check.__name__


def test_fused_rules_equal_rules_run_alone(spark, sf001):
    from panelaudit.operators.rules import apply_rule, counts_of_rules, rule_outcome
    from panelaudit.operators.summaries import by_account
    from panelaudit.plans import registry
    from panelaudit.sources.panel import load_panel
    panel = load_panel(spark, sf001)
    rules = {s.check_id: s.rule for s in registry.CHECKS if s.rule is not None and s.section != "revolving"}
    counts = counts_of_rules(by_account(panel, rules=rules), list(rules))
    for cid, rule in rules.items():
        alone = apply_rule(panel, rule).first().asDict()
        assert rule_outcome(rule, counts[cid]) == pytest.approx(alone), cid


def test_previous_value_across_load_days_matches_account_window(spark):
    rng = random.Random(11)
    rows = []
    for eid in range(12):
        hot = eid == 0
        for m in range(1, 7):
            n = rng.randint(20, 40) if hot else rng.randint(0, 3)
            for i in range(n):
                # The busy account is loaded on many days of each month, one row without a load time.
                ts = None if hot and i == 0 else dt.datetime(2023, m, 1) + dt.timedelta(days=rng.randint(0, 40),
                                                                                       seconds=rng.randint(0, 86399))
                rows.append({"eid": eid, "rpt_mth": month(2023, m), "load_ts": ts,
                             "tot_term": rng.choice([None, 6.0, 12.0, 24.0])})
    panel = make_panel(spark, rows).select("eid", "rpt_mth", "load_ts", "tot_term")
    w = Window.partitionBy("eid").orderBy("rpt_mth", "load_ts")
    naive = panel.select("eid", "rpt_mth", "load_ts", "tot_term", F.lag("tot_term").over(w).alias("adj"),
                         F.last("tot_term", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
                         .alias("skip"))
    got = with_previous(with_previous(panel, ["tot_term"], prefix="adj_"), ["tot_term"], ignore_nulls=True,
                        prefix="skip_").withColumnsRenamed({"adj_tot_term": "adj2", "skip_tot_term": "skip2"})
    joined = naive.join(got, [naive.eid == got.eid, naive.rpt_mth == got.rpt_mth,
                              naive.load_ts.eqNullSafe(got.load_ts)])
    assert joined.count() == len(rows)
    bad = joined.filter(~F.col("adj").eqNullSafe(F.col("adj2")) | ~F.col("skip").eqNullSafe(F.col("skip2")))
    assert bad.count() == 0


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_events_are_merged_with_the_history_not_broadcast(spark):
    panel = make_panel(spark, [{"eid": i % 9, "rpt_mth": month(2022, 1 + i // 9), "new_evt": float(i < 9), "fwd_amt": 100.0, "rcv_amt": 1.0} for i in range(90)])
    window = workout_window(panel)
    plan = _executed_plan(window)
    assert window.count() == 90
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_carried_values_are_merged_not_broadcast(spark):
    panel = make_panel(spark, [{"eid": i % 9, "rpt_mth": month(2022, 1 + i // 9), "cur_amt": float(i)} for i in range(90)])
    found = with_previous(panel, ["cur_amt"], order=["cur_amt"])
    plan = _executed_plan(found)
    assert found.filter("prev_cur_amt = cur_amt - 9").count() == 81
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
