WITH {cohorts},
nps AS ({query:net_promoter_score}),
rows_ AS (SELECT p.project, n.simid, n.answer, n.n, n.total FROM nps n JOIN projects p ON p.simid = n.simid),
pooled AS (
  SELECT r.project, CAST(NULL AS BIGINT) AS simid, r.answer, CAST(sum(r.n) AS BIGINT) AS n,
         CAST((SELECT sum(total) FROM (SELECT DISTINCT project, simid, total FROM rows_) AS d WHERE d.project = r.project) AS BIGINT) AS total
  FROM rows_ r GROUP BY r.project, r.answer
),
al AS (SELECT * FROM rows_ UNION ALL SELECT * FROM pooled)
SELECT project, simid, answer, n, total, CASE WHEN total > 0 THEN 100.0 * n / total ELSE 0.0 END AS pct,
       CASE WHEN total > 0 THEN CAST(sum(CASE WHEN answer = 'Promoter' THEN n ELSE 0 END) OVER (PARTITION BY project, simid)
                                   - sum(CASE WHEN answer = 'Detractor' THEN n ELSE 0 END) OVER (PARTITION BY project, simid) AS DOUBLE) / total END AS avg_nps_score
FROM al
