"""Builders of reference SQL (DuckDB) for row rules, shared by the per-module SQL constants."""

from __future__ import annotations


def ratio(num: str, den: str) -> str:
    """``num / den`` as double, null when the denominator is 0."""
    return f"CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0)"


def row_rule_sql(panel: str, hit: str) -> str:
    """hits, rate over all rows, accounts hit over all accounts, fired."""
    hits = f"count_if({hit})"
    acc_hit = f"count(DISTINCT CASE WHEN {hit} THEN eid END)"
    acc = "count(DISTINCT eid)"
    return panel + f"""SELECT CAST({hits} AS BIGINT) AS hits, {ratio(hits, "count(*)")} AS rate,
  CAST({acc_hit} AS BIGINT) AS accounts_hit, CAST({acc} AS BIGINT) AS accounts,
  {ratio(acc_hit, acc)} AS account_rate, {hits} > 0 AS fired
FROM p"""


def scoped_rule_sql(panel: str, hit: str, scope: str, scope_name: str = "scope_rows",
                    accounts_in_scope: bool = True) -> str:
    """hits in scope, scope size, rate over scope, accounts hit over scoped (or all) accounts, fired."""
    h = f"({scope}) AND ({hit})"
    hits = f"count_if({h})"
    rows = f"count_if({scope})"
    acc_hit = f"count(DISTINCT CASE WHEN {h} THEN eid END)"
    acc = f"count(DISTINCT CASE WHEN {scope} THEN eid END)" if accounts_in_scope else "count(DISTINCT eid)"
    return panel + f"""SELECT CAST({hits} AS BIGINT) AS hits, CAST({rows} AS BIGINT) AS {scope_name},
  {ratio(hits, rows)} AS rate, CAST({acc_hit} AS BIGINT) AS accounts_hit, CAST({acc} AS BIGINT) AS accounts,
  {ratio(acc_hit, acc)} AS account_rate, {hits} > 0 AS fired
FROM p"""


def null_share_sql(panel: str, column: str, threshold: float) -> str:
    """nulls, rate over all rows, fired above threshold."""
    nulls = f"count_if({column} IS NULL)"
    return panel + f"""SELECT CAST({nulls} AS BIGINT) AS nulls, {ratio(nulls, "count(*)")} AS rate,
  coalesce({ratio(nulls, "count(*)")} > {threshold}, false) AS fired
FROM p"""
