"""Reference SQL (DuckDB) for the attestation tables, used to test the Spark jobs."""

from __future__ import annotations

# An answer confirms when, stripped of surrounding white space, it is 'yes' in any case.
_WHITESPACE = r"[\x{09}-\x{0d}\p{Z}\x{85}]"
_CONFIRMS = f"coalesce(lower(regexp_replace(answer, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')) = 'yes', false)"

# Latest answer per product and question (time, then id, then text; untimed answers are oldest).
LATEST_ATTESTATION_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_code, question
                               ORDER BY answered_at DESC NULLS LAST, attestation_id DESC NULLS LAST,
                                        answer DESC NULLS LAST) AS pos,
         CAST(count(*) OVER (PARTITION BY product_code, question) AS BIGINT) AS answers,
         bool_or({_CONFIRMS}) OVER (PARTITION BY product_code, question) AS any_confirmed
  FROM attestations)
SELECT product_code, question, attestation_id, answer, answered_at, {_CONFIRMS} AS confirmed, any_confirmed, answers
FROM ranked WHERE pos = 1"""

# A High finding per product and question that no answer confirmed.
ATTESTATION_FINDINGS_SQL = f"""
WITH q AS (SELECT * FROM (VALUES ('default_definition', 'SA0', 'sc_orig', ['Score_Alignment', 'PD']),
                                 ('data_quality', 'DQ_ATT', 'ALL', ['Data'])) t(question, check_id, variable, parameters)),
c AS (SELECT DISTINCT product_code, question FROM attestations WHERE {_CONFIRMS})
SELECT p.product_code, q.check_id, q.variable, 'High' AS impact, q.parameters
FROM products p, q
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.product_code = p.product_code AND c.question = q.question)"""
