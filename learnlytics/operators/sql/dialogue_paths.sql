WITH {cohorts},
routes AS (
  SELECT a.logid, a.simid, a.userid, a.passed, string_agg(d.relationid, ' > ' ORDER BY d."end", d.id) AS path
  FROM (SELECT DISTINCT id, logid, relationid, "end" FROM user_dialogue_log) AS d
  JOIN cur a ON a.logid = d.logid AND a.complete = 1 AND a.userid IN (SELECT userid FROM learners)
  GROUP BY ALL
)
SELECT simid, path, rank() OVER (PARTITION BY simid ORDER BY count(*) DESC) AS path_rank, count(*) AS n_attempts,
       count(DISTINCT userid) AS n_learners, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY simid) AS pct,
       CAST(sum(passed) AS BIGINT) AS n_passed, 100.0 * sum(passed) / count(*) AS pct_passed
FROM routes GROUP BY simid, path
