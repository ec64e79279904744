WITH {cohorts},
pairs AS (
  SELECT simid, userid, CAST(min(start_ts) AS DATE) AS first, CAST(min(CASE WHEN complete = 1 THEN coalesce(end_ts, start_ts) END) AS DATE) AS done
  FROM cur WHERE userid IN (SELECT userid FROM learners) GROUP BY ALL
),
waits AS (SELECT simid, done, greatest(coalesce(done, (SELECT CAST(max(start) AS DATE) FROM user_sim_log)) - first, 0) AS day FROM pairs),
days AS (SELECT simid, day, count(done) AS n_completed FROM waits GROUP BY ALL HAVING count(done) > 0),
risk AS (SELECT d.*, (SELECT count(*) FROM waits w WHERE w.simid = d.simid AND w.day >= d.day) AS n_at_risk FROM days d)
SELECT r.simid, CAST(r.day AS INTEGER) AS day, r.n_at_risk, r.n_completed,
       100 * (1 - (SELECT product(1 - e.n_completed / e.n_at_risk) FROM risk e WHERE e.simid = r.simid AND e.day <= r.day)) AS pct_completed
FROM risk r
