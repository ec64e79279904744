WITH {cohorts},
qs AS (
  SELECT * FROM quiz_question
  WHERE typeid = 2 AND simid IN (SELECT simid FROM sims)
    AND lower(regexp_replace(question, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')) = 'how likely are you to recommend this simulation?'
),
top AS (SELECT questionid, max(value) AS top FROM quiz_option GROUP BY ALL),
kept AS (
  SELECT a.*, o.value FROM ans_cc a JOIN quiz_option o ON o.optionid = a.optionid AND o.questionid = a.questionid
  WHERE a.questionid IN (SELECT questionid FROM qs)
  QUALIFY row_number() OVER (PARTITION BY a.questionid, a.userid ORDER BY a.end_ts ASC NULLS LAST, a.logid, a.answerid) = 1
),
rated AS (
  SELECT q.simid, k.userid,
         CASE WHEN t.top >= 10 THEN CASE WHEN k.value BETWEEN 9 AND 10 THEN 'Promoter' WHEN k.value BETWEEN 7 AND 8 THEN 'Passive'
                                         WHEN k.value BETWEEN 0 AND 6 THEN 'Detractor' END
              ELSE CASE WHEN k.value BETWEEN 5 AND 7 THEN 'Promoter' WHEN k.value BETWEEN 3 AND 4 THEN 'Passive'
                        WHEN k.value BETWEEN 1 AND 2 THEN 'Detractor' END END AS answer
  FROM kept k JOIN qs q ON q.questionid = k.questionid JOIN top t ON t.questionid = k.questionid
),
facts AS (SELECT simid, answer, count(*) AS n FROM rated GROUP BY ALL),
tot AS (SELECT simid, count(*) AS total FROM rated GROUP BY ALL),
base AS (
  SELECT s.simid, s.simname, b.answer, CAST(coalesce(f.n, 0) AS BIGINT) AS n, CAST(coalesce(t.total, 0) AS BIGINT) AS total
  FROM sims s CROSS JOIN (VALUES ('Promoter'), ('Passive'), ('Detractor')) AS b(answer)
  LEFT JOIN facts f ON f.simid = s.simid AND f.answer = b.answer
  LEFT JOIN tot t ON t.simid = s.simid
  WHERE s.simid IN (SELECT simid FROM qs)
)
SELECT simid, simname, answer, n, total, CASE WHEN total > 0 THEN 100.0 * n / total ELSE 0.0 END AS pct,
       CASE WHEN total > 0 THEN CAST(sum(CASE WHEN answer = 'Promoter' THEN n ELSE 0 END) OVER (PARTITION BY simid)
                                   - sum(CASE WHEN answer = 'Detractor' THEN n ELSE 0 END) OVER (PARTITION BY simid) AS DOUBLE) / total END AS avg_nps_score
FROM base
