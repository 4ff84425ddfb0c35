"""Reports for credit-loss models against plain Python over the delivered rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from panelaudit import jobs
from panelaudit.plans import credit_losses, scores
from panelaudit.sources.panel import load_panel
from tests.conftest import data_root, make_panel, month
from tests.test_model_panel import number, usable


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not delivered")
    return path


def histories_of(rows):
    history = defaultdict(dict)
    for (eid, day), r in usable(rows).items():
        history[eid][number(day)] = r
    return history


@pytest.fixture(scope="module")
def histories(spark, folder):
    return histories_of(load_panel(spark, folder).collect())


def expected_moves(histories):
    months = {m for rows in histories.values() for m in rows}
    out = {}
    for m in sorted(m for m in months if m - 1 in months):
        change = Counter({"opening": 0.0, "closing": 0.0})
        for rows in histories.values():
            now, before = rows.get(m), rows.get(m - 1)
            if not now and not before:
                continue
            a, b = (before and before.cur_amt) or 0.0, (now and now.cur_amt) or 0.0
            change["opening"] += a
            change["closing"] += b
            group = ("entered" if min(rows) >= m else "returned" if not before else "ended" if max(rows) < m else "paused" if not now
                     else "unreported" if None in (now.cur_amt, before.cur_amt) else "charged_off" if now.fl_wo == 1 else "repaid" if b < a else "increased")
            change[group] += b - a
        out[m] = change
    return out


def test_balance_changes(spark, folder, histories):
    expected = expected_moves(histories)
    got = {number(r.month): r.asDict() for r in jobs.balance_rollforward(spark, folder).collect()}
    assert set(got) == set(expected)
    for m, r in got.items():
        assert {k: v for k, v in r.items() if k != "month"} == pytest.approx({k: expected[m][k] for k in r if k != "month"}, abs=1e-4)


def test_each_kind_of_balance_change(spark):
    def row(eid, m, balance, **more):
        return {"eid": eid, "rpt_mth": month(2021 + (m > 12), (m - 1) % 12 + 1), "cur_amt": balance} | more

    rows = [row(1, 12, 10.0), row(1, 13, 4.0), row(2, 12, 5.0), row(2, 14, 7.0), row(3, 13, 1.0), row(3, 14, 2.5),
            row(4, 12, None), row(4, 13, 3.0), row(4, 14, 0.5, fl_wo=1.0)]
    got = {r.month: {k: v for k, v in r.asDict().items() if v and k != "month"} for r in credit_losses.balance_rollforward(make_panel(spark, rows)).collect()}
    assert got == {month(2022, 1): {"opening": 15.0, "entered": 1.0, "paused": -5.0, "unreported": 3.0, "repaid": -6.0, "closing": 8.0},
                   month(2022, 2): {"opening": 8.0, "returned": 7.0, "ended": -4.0, "charged_off": -2.5, "increased": 1.5, "closing": 10.0}}


def test_exits_by_age(spark, folder, histories):
    at_risk, exits = Counter(), {"defaulted": Counter(), "closed": Counter()}
    for rows in histories.values():
        starts = [rows[m].dt_start for m in sorted(rows) if rows[m].dt_start]
        out = next((m for m in sorted(rows) if 1 in (rows[m].fl_evt, rows[m].fl_wo, rows[m].fl_close)), None)
        if not starts or min(rows) < number(starts[-1]) or out == min(rows):
            continue
        start = number(starts[-1])
        at_risk.update(range(min(rows) - start + 1, (out or max(rows)) - start + 1))
        if out:
            exits["defaulted" if 1 in (rows[out].fl_evt, rows[out].fl_wo) else "closed"][out - start] += 1
    still, defaulted, closed, expected = 1.0, 0.0, 0.0, []
    for age in sorted(at_risk):
        d, c, n = exits["defaulted"][age], exits["closed"][age], at_risk[age]
        defaulted, closed = defaulted + still * d / n, closed + still * c / n
        still = 1 - defaulted - closed
        expected.append((age, n, d, c, still, defaulted, closed))
    got = sorted(map(tuple, jobs.lifetime_exit_rates(spark, folder).collect()))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, abs=1e-9)


def developed(histories):
    latest = max(m for rows in histories.values() for m in rows)
    members, exposure, cash = Counter(), Counter(), Counter()
    for rows in histories.values():
        m = next((m for m in sorted(rows) if rows[m].new_evt == 1 and (rows[m].fwd_amt or 0) > 0), None)
        if m is None:
            continue
        members[m] += 1
        exposure[m] += rows[m].fwd_amt
        for k in range(m, m + 37):
            if k in rows and rows[k].rcv_amt is not None:
                t, rate = round((rows[k].rpt_mth - rows[m].rpt_mth).days / 30.44), rows[k].ann_rate
                if t == 0 or rate is not None:
                    cash[m, k - m] += rows[k].rcv_amt / (1 + max(rate or 0, 0) / 12) ** t
    out = {}
    for m in members:
        total = 0.0
        for age in range(37):
            known = [c for c in members if c + age <= latest]
            if m + age <= latest:
                total += cash[m, age] / exposure[m]
            elif known:
                total += sum(cash[c, age] for c in known) / sum(exposure[c] for c in known)
            out[m, age] = (members[m], exposure[m], total, m + age > latest)
    return out


def test_recoveries_by_cohort_and_age(spark, folder, histories):
    expected = developed(histories)
    got = {(number(r.cohort), r.age): tuple(r)[2:] for r in jobs.recovery_development(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, values in got.items():
        assert values == pytest.approx(expected[key])


def test_drawn_share_of_unused_limits(spark, folder):
    expected = {}
    for eid, rows in histories_of(load_panel(spark, folder, "RC01").collect()).items():
        for m, r in rows.items():
            before = rows.get(m - 12)
            if r.new_evt == 1 and (r.fwd_amt or 0) > 0 and before and before.fl_evt == 0:
                limit, balance = before.max_lim, before.cur_amt
                usable_limit = None not in (limit, balance) and limit > balance
                expected[eid, r.rpt_mth] = (limit, balance, r.fwd_amt, (r.fwd_amt - balance) / (limit - balance) if usable_limit else None)
    got = {(r.eid, r.default_month): tuple(r)[2:] for r in jobs.credit_conversion_factors(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, values in got.items():
        assert values == pytest.approx(expected[key])


def calibrated(spark, folder):
    """Each score's probability by its definition: the least, over lower starts, of the highest mean up to any higher end."""
    targets = defaultdict(lambda: defaultdict(list))
    for r in scores.score_segments(load_panel(spark, folder)).collect():
        if r.target in (0, 1):
            targets[r.score_name][r.score].append(r.target)
    out = {}
    for name, values in targets.items():
        order = sorted(values)
        total, bad = [0], [0]
        for s in order:
            total.append(total[-1] + len(values[s]))
            bad.append(bad[-1] + sum(values[s]))
        for i, s in enumerate(order):
            pd = min(max((bad[j] - bad[k]) / (total[j] - total[k]) for j in range(i + 1, len(total))) for k in range(i + 1))
            out[name, s] = (len(values[s]), sum(values[s]), pd)
    return out


def test_default_probability_by_score(spark, folder):
    expected = calibrated(spark, folder)
    got = {(r.score_name, r.score): tuple(r)[2:] for r in jobs.score_calibration(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, values in got.items():
        assert values == pytest.approx(expected[key], abs=1e-12)


def test_expected_losses(spark, folder, histories):
    by_score = calibrated(spark, folder)
    ends = [v for (_, age), v in developed(histories).items() if age == 36]
    lost = min(max(1 - sum(v[1] * v[2] for v in ends) / sum(v[1] for v in ends), 0), 1) if ends else None
    overall = sum(v[1] for v in by_score.values()) / sum(v[0] for v in by_score.values()) if by_score else None
    latest = max(m for rows in histories.values() for m in rows)
    expected = {}
    for eid, rows in histories.items():
        r = rows.get(latest)
        if r is None or r.fl_close != 0 or r.fl_wo != 0:
            continue
        name = None if r.mos_bk is None else "sc_orig" if r.mos_bk < 6 else "sc_curr"
        listed = sorted(s for n, s in by_score if n == name)
        if r.fl_evt == 1:
            pd = 1.0
        elif not listed or r[name] is None:
            pd = overall
        else:
            pd = by_score[name, max((s for s in listed if s <= r[name]), default=listed[0])][2]
        exposure = max(r.cur_amt or 0.0, 0.0)
        expected[eid] = (exposure, pd, lost, None if None in (pd, lost) else exposure * pd * lost)
    got = {r.eid: tuple(r)[1:] for r in jobs.expected_credit_loss(spark, folder).collect()}
    assert set(got) == set(expected)
    for eid, values in got.items():
        assert values == pytest.approx(expected[eid])


def test_empty_panel(spark, folder):
    empty = load_panel(spark, folder).limit(0)
    for report in (credit_losses.balance_rollforward, credit_losses.lifetime_exit_rates, credit_losses.recovery_development,
                   credit_losses.expected_credit_loss, scores.score_calibration):
        assert report(empty).count() == 0
    assert credit_losses.credit_conversion_factors(load_panel(spark, folder, "RC01").limit(0)).count() == 0
