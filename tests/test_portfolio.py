"""The run over all products: statuses, and a failing product that doesn't stop the others."""

from __future__ import annotations

import pytest

from panelaudit.plans import findings, portfolio, runs
from panelaudit.sources.panel import PanelTypeError, load_panel


@pytest.fixture
def validated(spark, monkeypatch):
    """Validation runs are recorded instead of made; they are tested on their own."""
    codes = []

    def run(spark, data_dir, product, out_dir, run_date):
        codes.append(product)
        return findings.empty_findings(spark)

    monkeypatch.setattr(runs, "validation_run", run)
    return codes


def test_status_of_each_product(spark, sf0001, validated):
    got = {r.product_code: r for r in portfolio.portfolio_validation_run(spark, sf0001).collect()}
    assert sorted(validated) == ["RC01", "TL01"]
    assert {code: r.status for code, r in got.items()} == {
        "TL01": "validated", "RC01": "validated", "TL02": "no panel", "MG01": "no panel", "RC02": "no panel", "AU01": "no panel"}
    panel = load_panel(spark, sf0001)
    assert (got["TL01"].rows, got["TL01"].months) == (panel.count(), panel.filter("rpt_mth is not null").select("rpt_mth").distinct().count())
    open_items = findings.attestation_findings(*(spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("attestations", "products"))).collect()
    for code in ("TL02", "MG01", "RC02", "AU01"):
        assert (got[code].rows, got[code].high) == (None, sum(r.product_code == code for r in open_items))


def test_unusable_types_and_failures(spark, sf0001, validated, monkeypatch):
    def load(spark, data_dir, code):
        raise PanelTypeError("made up for the test") if code == "TL01" else OSError("made up for the test")

    monkeypatch.setattr(portfolio, "load_panel", load)
    with pytest.raises(ExceptionGroup) as raised:
        portfolio.portfolio_validation_run(spark, sf0001)
    assert [type(e) for e in raised.value.exceptions] == [OSError]
    assert not validated
