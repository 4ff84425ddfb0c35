"""Row rules: count rows that break a rule and the accounts they belong to.

Most checks test a predicate on each panel row and report the number of hit rows,
a rate over some denominator, and the share of accounts with at least one hit.
Counting distinct accounts is done in two levels (per account, then overall) so
that one exchange on the account key serves every count, and the partial
aggregate collapses a hot account inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelaudit.functions.columns import count_true, truthy


def rule_counts(panel: DataFrame, hit: Column, scope: Column | None = None, key: str = "eid") -> DataFrame:
    """One row of counts for a row predicate.

    Columns: ``hits`` (rows in scope that hit), ``scope_rows``, ``rows`` (all rows),
    ``accounts_hit``, ``scope_accounts``, ``accounts`` (distinct non-null keys).
    A null predicate never hits; without ``scope`` every row is in scope.
    """
    in_scope = truthy(scope) if scope is not None else F.lit(True)
    per_account = panel.groupBy(key).agg(
        count_true(in_scope & truthy(hit)).alias("h"),
        F.count_if(in_scope).alias("s"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_account.selectExpr(
        "coalesce(sum(h), 0) AS hits",
        "coalesce(sum(s), 0) AS scope_rows",
        "coalesce(sum(n), 0) AS rows",
        f"count_if(`{key}` IS NOT NULL AND h > 0) AS accounts_hit",
        f"count_if(`{key}` IS NOT NULL AND s > 0) AS scope_accounts",
        f"count_if(`{key}` IS NOT NULL) AS accounts",
    )


def row_rule(panel: DataFrame, hit: Column, key: str = "eid") -> DataFrame:
    """hits, rate over all rows, accounts hit over all accounts, fired."""
    return rule_counts(panel, hit, key=key).selectExpr(
        "hits",
        "try_divide(CAST(hits AS DOUBLE), CAST(rows AS DOUBLE)) AS rate",
        "accounts_hit",
        "accounts",
        "try_divide(CAST(accounts_hit AS DOUBLE), CAST(accounts AS DOUBLE)) AS account_rate",
        "hits > 0 AS fired",
    )


def scoped_rule(panel: DataFrame, hit: Column, scope: Column, scope_name: str = "scope_rows",
                accounts_in_scope: bool = True, key: str = "eid") -> DataFrame:
    """hits, scope size, rate over the scope, accounts hit over scoped (or all) accounts, fired."""
    accounts = "scope_accounts" if accounts_in_scope else "accounts"
    return rule_counts(panel, hit, scope, key=key).selectExpr(
        "hits",
        f"scope_rows AS `{scope_name}`",
        "try_divide(CAST(hits AS DOUBLE), CAST(scope_rows AS DOUBLE)) AS rate",
        "accounts_hit",
        f"{accounts} AS accounts",
        f"try_divide(CAST(accounts_hit AS DOUBLE), CAST({accounts} AS DOUBLE)) AS account_rate",
        "hits > 0 AS fired",
    )


@dataclass(frozen=True)
class RowRule:
    """A row predicate with its denominator.

    Without ``scope`` the rate is over all rows and the account share over all
    accounts.  With ``scope`` the rate is over the scope rows (reported under
    ``scope_name``) and, when ``accounts_in_scope``, the account share is over
    accounts with a scope row.
    """

    hit: Callable[[], Column]
    scope: Callable[[], Column] | None = None
    scope_name: str = "scope_rows"
    accounts_in_scope: bool = True


def apply_rule(panel: DataFrame, rule: RowRule, key: str = "eid") -> DataFrame:
    """The result table of one rule on its own."""
    if rule.scope is None:
        return row_rule(panel, rule.hit(), key=key)
    return scoped_rule(panel, rule.hit(), rule.scope(), rule.scope_name, rule.accounts_in_scope, key=key)


def _div(a, b) -> float | None:
    return None if not b else float(a) / float(b)


def rule_outcome(rule: RowRule, counts: dict) -> dict:
    """The result row of ``apply_rule`` computed from the rule's counts (same columns, same order)."""
    if rule.scope is None:
        return {"hits": counts["hits"], "rate": _div(counts["hits"], counts["rows"]),
                "accounts_hit": counts["accounts_hit"], "accounts": counts["accounts"],
                "account_rate": _div(counts["accounts_hit"], counts["accounts"]), "fired": counts["hits"] > 0}
    accounts = counts["scope_accounts"] if rule.accounts_in_scope else counts["accounts"]
    return {"hits": counts["hits"], rule.scope_name: counts["scope_rows"],
            "rate": _div(counts["hits"], counts["scope_rows"]), "accounts_hit": counts["accounts_hit"],
            "accounts": accounts, "account_rate": _div(counts["accounts_hit"], accounts),
            "fired": counts["hits"] > 0}


def counts_of_rules(accounts: DataFrame, names: list[str], key: str = "eid") -> dict[str, dict]:
    """Counts of many rules from one row per account with ``hits_<name>`` and ``scope_<name>`` (``by_account``).

    One global aggregate gives the totals; the result is one small row, read on the driver.
    """
    known = f"`{key}` IS NOT NULL"
    totals = ["coalesce(sum(_account_rows), 0) AS rows", f"count_if({known}) AS accounts"]
    for name in names:
        totals += [f"coalesce(sum(hits_{name}), 0) AS hits_{name}", f"coalesce(sum(scope_{name}), 0) AS scope_rows_{name}",
                   f"count_if({known} AND hits_{name} > 0) AS accounts_hit_{name}",
                   f"count_if({known} AND scope_{name} > 0) AS scope_accounts_{name}"]
    row = accounts.selectExpr(*totals).first()
    return {name: {"rows": row["rows"], "accounts": row["accounts"],
                   **{part: row[f"{part}_{name}"] for part in ("hits", "scope_rows", "accounts_hit", "scope_accounts")}} for name in names}
