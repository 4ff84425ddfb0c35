"""Reference SQL (DuckDB) for the score-alignment checks built on the full quantile segmentation."""

from __future__ import annotations

from panelaudit.plans.rules_sql import ratio
from panelaudit.sources.panel_sql import LOADED_TERM_PANEL_SQL as P

_POPULATION = P + """
, pop AS (SELECT 'sc_orig' AS score_name, eid, rpt_mth, sc_orig AS score, grp2 AS target
          FROM p WHERE grp1 = 0 AND mos_bk < 6
          UNION ALL
          SELECT 'sc_curr', eid, rpt_mth, sc_curr, grp2 FROM p WHERE grp1 = 0 AND mos_bk >= 6),
valid AS (SELECT * FROM pop WHERE score IS NOT NULL AND target IS NOT NULL),
plan AS (SELECT score_name, count(*) AS n, least(10, greatest(3, count(DISTINCT score) // 5)) AS k
         FROM valid GROUP BY score_name HAVING count(*) >= 100)
"""

# Quantile edges by explicit interpolation between order statistics, then bins.
_SEGMENTS = _POPULATION + """
, ranked AS (SELECT v.score_name, v.score, row_number() OVER (PARTITION BY v.score_name ORDER BY v.score) - 1 AS r
             FROM valid v JOIN plan USING (score_name)),
pos AS (SELECT score_name, i, i * (n - 1) / k AS pos FROM plan, range(0, 11) t(i) WHERE i <= k),
edges AS (SELECT pos.score_name, lo.score + (pos.pos - floor(pos.pos)) * (hi.score - lo.score) AS edge
          FROM pos JOIN ranked lo ON lo.score_name = pos.score_name AND lo.r = floor(pos.pos)
                   JOIN ranked hi ON hi.score_name = pos.score_name AND hi.r = ceil(pos.pos)),
de AS (SELECT DISTINCT score_name, edge FROM edges),
seg AS (SELECT v.score_name, v.eid, v.rpt_mth, v.score, v.target,
               CAST(greatest((SELECT count(*) FROM de WHERE de.score_name = v.score_name AND de.edge < v.score) - 1, 0)
                    AS INTEGER) AS segment
        FROM valid v JOIN plan USING (score_name))
"""

SCORE_SEGMENTS_SQL = _SEGMENTS + "SELECT score_name, eid, rpt_mth, score, target, segment FROM seg"

SCORE_MONOTONICITY_SQL = _SEGMENTS + """
, r AS (SELECT score_name, segment, count(*) AS rows, avg(target) AS rate FROM seg GROUP BY ALL),
fl AS (SELECT score_name, arg_min(rate, segment) AS first_rate, arg_max(rate, segment) AS last_rate FROM r GROUP BY ALL),
s AS (SELECT r.*, last_rate > first_rate AS asc_dir, lag(rate) OVER (PARTITION BY r.score_name ORDER BY segment) AS prev
      FROM r JOIN fl USING (score_name)),
v AS (SELECT *, count_if(CASE WHEN asc_dir THEN rate < prev ELSE rate > prev END)
                  OVER (PARTITION BY score_name) AS violations FROM s)
SELECT score_name, segment, CAST(rows AS BIGINT) AS rows, rate,
       CASE WHEN asc_dir THEN 'ascending' ELSE 'descending' END AS direction,
       CAST(violations AS BIGINT) AS violations, violations > 1 AS fired
FROM v"""

SCORE_EXTREMES_SQL = _POPULATION + f"""
SELECT score_name, CAST(count(*) AS BIGINT) AS valid, CAST(count_if(score = 0) AS BIGINT) AS zeros,
       {ratio("count_if(score = 0)", "count(*)")} AS zero_rate, CAST(count_if(score > 1000) AS BIGINT) AS over,
       {ratio("count_if(score > 1000)", "count(*)")} AS over_rate,
       count_if(score = 0) > 0 OR count_if(score > 1000) > 0 AS fired
FROM valid WHERE score_name IN (SELECT score_name FROM plan) GROUP BY score_name"""

SCORE_MISSING_SQL = _POPULATION + f"""
, q AS (SELECT * FROM pop WHERE score_name IN (SELECT score_name FROM plan)),
o AS (SELECT score_name, {ratio("count_if(score IS NULL)", "count(*)")} AS rate FROM q GROUP BY score_name),
m AS (SELECT score_name, rpt_mth AS month, {ratio("count_if(score IS NULL)", "count(*)")} AS rate
      FROM q WHERE rpt_mth IS NOT NULL GROUP BY ALL)
SELECT m.score_name, m.month, m.rate, coalesce(o.rate > 0.05, false) AS issue FROM m JOIN o USING (score_name)
UNION ALL
SELECT score_name, NULL, rate, coalesce(rate > 0.05, false) FROM o"""

SCORE_DRIFT_SQL = _POPULATION + """
, m AS (SELECT score_name, rpt_mth AS month, avg(score) AS mean FROM valid
        WHERE rpt_mth IS NOT NULL AND score_name IN (SELECT score_name FROM plan) GROUP BY ALL),
s AS (SELECT score_name, avg(mean) AS mu, stddev_samp(mean) AS sd, count(*) AS k FROM m GROUP BY ALL)
SELECT m.score_name, m.month, m.mean, CASE WHEN s.sd <> 0 THEN (m.mean - s.mu) / s.sd END AS z,
       coalesce(abs(CASE WHEN s.sd <> 0 THEN (m.mean - s.mu) / s.sd END) > 2.5, false) AS fired
FROM m JOIN s USING (score_name) WHERE s.k > 3"""
