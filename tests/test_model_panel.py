"""The model-ready panel and its reports against plain Python over the delivered rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from panelaudit import jobs
from panelaudit.operators import sequence
from panelaudit.operators.running import running_totals
from panelaudit.plans import affected_accounts, model_panel, scores
from panelaudit.sources import storage
from panelaudit.sources.panel import load_panel
from tests.conftest import data_root, make_panel, month


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not delivered")
    return path


@pytest.fixture(scope="module")
def delivered(spark, folder):
    return load_panel(spark, folder).collect()


def number(day):
    return day.year * 12 + day.month


def usable(rows):
    by_key = defaultdict(set)
    for r in rows:
        if r.rpt_mth is not None and r.eid != model_panel.SUSPENSE_ACCOUNT:
            by_key[r.eid, r.rpt_mth].add(r)
    kept = {}
    for key, found in by_key.items():
        latest = max((r.load_ts for r in found if r.load_ts), default=None)
        last = [r for r in found if r.load_ts == latest]
        if len(last) == 1:
            kept[key] = last[0]
    return kept


def test_one_current_row_per_account_and_month(spark, folder, delivered):
    got = jobs.model_ready_panel(spark, folder).collect()
    assert Counter(got) == Counter(usable(delivered).values())


def test_every_distinct_row_gets_one_verdict(spark, folder, delivered):
    judged = model_panel.judged_rows(load_panel(spark, folder)).drop("verdict").collect()
    assert Counter(judged) == Counter(set(delivered))


def test_verdicts(spark):
    def row(eid, m, balance, load):
        return {"eid": eid, "rpt_mth": m, "cur_amt": balance, "load_ts": load}

    import datetime as dt
    first, second = dt.datetime(2022, 2, 1), dt.datetime(2022, 3, 1)
    m = month(2022, 1)
    panel = make_panel(spark, [row(1, m, 1.0, first), row(1, m, 2.0, second), row(1, m, 2.0, second),
                               row(2, m, 1.0, first), row(2, m, 2.0, first), row(3, None, 1.0, first),
                               row(model_panel.SUSPENSE_ACCOUNT, m, 1.0, first)])
    got = sorted((r.eid, r.cur_amt, r.verdict) for r in model_panel.judged_rows(panel).collect())
    assert got == [(1, 1.0, "superseded"), (1, 2.0, "kept"), (2, 1.0, "conflict"), (2, 2.0, "conflict"), (3, 1.0, "no month"),
                   (model_panel.SUSPENSE_ACCOUNT, 1.0, "suspense")]


def test_targets_against_the_history(spark, folder, delivered):
    kept = usable(delivered)
    history = defaultdict(dict)
    for (eid, day), r in kept.items():
        history[eid][number(day)] = r
    compared, wrong, accounts = Counter(), Counter(), defaultdict(set)
    for eid, rows in history.items():
        for m, r in rows.items():
            expected, before = {}, rows.get(m - 1)
            if before:
                expected = {"lag_fl_evt": before.fl_evt, "lag_fl_wo": before.fl_wo,
                            "new_evt": int(r.fl_evt == 1 and before.fl_evt == 0), "new_wo": int(r.fl_wo == 1 and before.fl_wo == 0)}
            if r.fl_evt == 0:
                ahead = sorted(k - m for k, x in rows.items() if k > m and x.fl_evt == 1)
                if ahead:
                    expected["mos_to_evt"] = ahead[0]
                if ahead and ahead[0] <= 12:
                    expected["grp2"] = 1
                elif max(rows) - m >= 12:
                    expected["grp2"] = 0
            for name, value in expected.items():
                if r[name] is not None:
                    compared[name] += 1
                    if r[name] != value:
                        wrong[name] += 1
                        accounts[name].add(eid)
    got = {r.variable: (r.compared, r.mismatches, r.accounts_hit) for r in jobs.target_reconciliation(spark, folder).collect()}
    assert got == {v: (compared[v], wrong[v], len(accounts[v])) for v in ("lag_fl_evt", "new_evt", "lag_fl_wo", "new_wo", "grp2", "mos_to_evt")}


def test_vintages_against_a_plain_count(spark, folder, delivered):
    kept = usable(delivered)
    opened, defaulted = {}, {}
    for (eid, day), r in sorted(kept.items()):
        if r.dt_start:
            opened[eid] = r.dt_start.replace(day=1)
        if r.fl_evt == 1:
            defaulted.setdefault(eid, day)
    first, last = min(d for _, d in kept), max(d for _, d in kept)
    expected = {}
    for cohort in {c for c in opened.values() if first <= c <= last}:
        members = [e for e, c in opened.items() if c == cohort]
        for age in range(number(last) - number(cohort) + 1):
            expected[cohort, age] = (len(members), sum(e in defaulted and number(defaulted[e]) - number(cohort) <= age for e in members))
    got = {(r.cohort, r.age): (r.accounts, r.defaulted) for r in jobs.default_vintages(spark, folder).collect()}
    assert got == expected


def test_migration_against_a_plain_count(spark, folder, delivered):
    def state(r):
        for name, flag in (("charged off", r.fl_wo), ("closed", r.fl_close), ("default", r.fl_evt)):
            if flag == 1:
                return name
        if r.past_d is None:
            return "unknown"
        return next((n for n, top in (("current", 0), ("cycle 1", 30), ("cycle 2", 60)) if r.past_d <= top), "cycle 3+")

    kept = {(eid, number(day)): r for (eid, day), r in usable(delivered).items()}
    months = {m for _, m in kept}
    accounts, balance = Counter(), Counter()
    for (eid, m), r in kept.items():
        if m + 1 in months:
            move = r.rpt_mth, state(r), state(kept[eid, m + 1]) if (eid, m + 1) in kept else "absent"
            accounts[move] += 1
            balance[move] += r.cur_amt or 0
    got = jobs.delinquency_migration(spark, folder).collect()
    assert {(r.month, r.from_state, r.to_state): r.accounts for r in got} == accounts
    for r in got:
        assert r.balance == pytest.approx(balance[r.month, r.from_state, r.to_state])
        assert r.share == pytest.approx(r.accounts / sum(n for (m, s, _), n in accounts.items() if (m, s) == (r.month, r.from_state)))


def test_discrimination_against_all_pairs(spark, folder):
    rows = defaultdict(list)
    for r in scores.score_segments(load_panel(spark, folder)).collect():
        for scope in {r.rpt_mth, None}:
            rows[r.score_name, scope].append((r.score, r.target))
    got = scores.score_discrimination(load_panel(spark, folder)).collect()
    assert len(got) == len(rows)
    for r in got:
        bads, goods = ([s for s, t in rows[r.score_name, r.month] if t == target] for target in (1, 0))
        assert (r.bads, r.goods) == (len(bads), len(goods))
        if not bads or not goods:
            assert r.auc is r.gini is r.ks is None
            continue
        pairs = sum((g > b) + (g == b) / 2 for b in bads for g in goods) / len(bads) / len(goods)
        gap = max(abs(sum(b <= v for b in bads) / len(bads) - sum(g <= v for g in goods) / len(goods)) for v in {*bads, *goods})
        assert (r.auc, r.gini, r.ks) == pytest.approx((pairs, 2 * pairs - 1, gap))


def test_accounts_at_fault_and_their_histories(spark, folder, delivered):
    panel = load_panel(spark, folder)
    faults = defaultdict(set)
    for check in affected_accounts.ACCOUNT_CHECKS:
        faults[check] = {r.eid for r in affected_accounts.ACCOUNT_CHECKS[check](panel).collect()} - {None}
    total = len({r.eid for r in delivered} - {None})
    got = {r.check_id: (r.affected_accounts, r.total_accounts) for r in jobs.account_impact(spark, folder).collect()}
    assert got == {c: (len(e), total) for c, e in [*faults.items(), ("ANY", set().union(*faults.values()))]}

    expected = Counter((check, rank, *(r[c] for c in affected_accounts.HISTORY_COLUMNS))
                       for check in affected_accounts.HISTORY_CHECKS for rank, eid in enumerate(sorted(faults[check]), 1)
                       for r in delivered if r.eid == eid and r.rpt_mth is not None)
    assert Counter(map(tuple, jobs.example_histories(spark, folder).collect())) == expected


def test_checks_of_accounts_share_their_reads(spark, monkeypatch):
    """Each summary is computed once, however many checks read it; odd rows count as in each check alone."""
    day = dt.datetime(2023, 5, 1)
    closing = [(None, 1.0), (1, 1.0), (2, None), (3, 0.0), (4, 0.0)]
    rows = [{"eid": eid, "rpt_mth": month(2023, m) if m else None, "load_ts": day if copy else None, "fl_close": closed, "fl_wo": closed,
             "fl_restr": 0.0 if eid != 3 else None, "tot_term": None if m == 2 else 12.0 + (m or 0) * (eid == 2), "new_evt": float(m in (1, 3) and eid == 2),
             "face_val": 100.0 + (m or 0) * (eid == 3), "init_amt": 5.0, "dt_end": month(2030, 1 + (m or 0) % 2) if eid in (2, 4) else None}
            for eid in (1, 2, 3, 4, None) for m, closed in closing for copy in (0, 0, 1)]
    panel = make_panel(spark, rows)
    alone = {c: {r.eid for r in check(panel).collect()} - {None} for c, check in affected_accounts.ACCOUNT_CHECKS.items()}
    assert sum(map(bool, alone.values())) > 4
    steps = []
    monkeypatch.setattr(sequence, "written", lambda df, purpose: steps.append(purpose) or storage.written(df, purpose))
    got = {r.check_id: r.affected_accounts for r in affected_accounts.account_impact(panel).collect()}
    assert got == {c: len(e) for c, e in alone.items()} | {"ANY": len(set().union(*alone.values()))}
    assert steps == ["histories"]
    histories = affected_accounts.example_histories(panel)
    assert "SortMergeJoin" not in histories._jdf.queryExecution().executedPlan().toString()  # few accounts don't move the panel's rows
    ranks = {(r.check_id, r.eid): r.account_rank for r in histories.collect()}
    assert ranks == {(c, eid): i for c in affected_accounts.HISTORY_CHECKS for i, eid in enumerate(sorted(alone[c]), 1)}
    assert steps == ["histories"] * 2


def test_unmatched_records_by_month(spark, folder):
    per = jobs.revolving_suspense_share(spark, folder).collect()
    stored = spark.read.parquet(f"{folder}/revolving_suspense.parquet").collect()
    months = Counter(r.obs_month for r in stored if r.obs_month and 1 <= r.obs_month % 100 <= 12)  # others aren't months
    assert {r.month.year * 100 + r.month.month: r.suspense_rows for r in per if r.suspense_rows} == months
    panel = Counter(r.rpt_mth for r in load_panel(spark, folder, "RC01").collect() if r.rpt_mth)
    assert {r.month: r.total_rows - r.suspense_rows for r in per if r.total_rows > r.suspense_rows} == panel


def test_running_totals_with_null_groups(spark):
    rows = spark.createDataFrame([(g, i, i % 3) for g in ("a", None) for i in range(50)], "g string, i int, n int")
    for r in running_totals(rows, ["g"], "i", ["n"]).collect():
        assert (r.n_so_far, r.n_total) == (sum(k % 3 for k in range(r.i + 1)), sum(k % 3 for k in range(50)))


def test_reports_on_an_empty_panel(spark, folder):
    empty = load_panel(spark, folder).limit(0)
    assert model_panel.model_ready_panel(empty).count() == 0
    assert model_panel.default_vintages(empty).count() == 0
    assert model_panel.delinquency_migration(empty).count() == 0
    assert {(r.compared, r.rate) for r in model_panel.target_reconciliation(empty).collect()} == {(0, None)}
    assert {(r.affected_accounts, r.account_rate) for r in affected_accounts.account_impact(empty).collect()} == {(0, 0.0)}
