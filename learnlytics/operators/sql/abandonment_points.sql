WITH {cohorts},
steps AS (
  SELECT a.logid, a.simid, a.complete, d.id, d."end" AS taken, CAST(split_part(d.relationid, '-', 1) AS BIGINT) AS source,
         CAST(split_part(d.relationid, '-', 2) AS BIGINT) AS target
  FROM (SELECT DISTINCT id, logid, relationid, "end" FROM user_dialogue_log WHERE regexp_full_match(relationid, '[0-9]+-[0-9]+')) AS d
  JOIN cur a ON a.logid = d.logid AND a.userid IN (SELECT userid FROM learners)
),
reached AS (SELECT logid, simid, source AS node FROM steps UNION SELECT logid, simid, target FROM steps),
stops AS (SELECT logid, target AS node FROM steps WHERE complete = 0 QUALIFY row_number() OVER (PARTITION BY logid ORDER BY taken DESC, id DESC) = 1)
SELECT r.simid, r.node, count(*) AS n_reached, count(s.logid) AS n_abandoned, 100.0 * count(s.logid) / count(*) AS pct
FROM reached r LEFT JOIN stops s ON s.logid = r.logid AND s.node = r.node
GROUP BY r.simid, r.node
