WITH {cohorts},
accounts AS (
  SELECT userid, lower(regexp_replace(uid, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')) AS uid_key FROM learners
),
facts AS (
  SELECT uid_key, count(DISTINCT simid) AS n_started, count(DISTINCT simid) FILTER (complete = 1) AS n_completed,
         max(end_ts) FILTER (complete = 1) AS last_completion
  FROM la JOIN accounts USING (userid) GROUP BY uid_key
),
todo AS (
  SELECT r.uid_key, list(s.simid ORDER BY s.simid) AS open_sims
  FROM roster_one r CROSS JOIN sims s
  WHERE NOT EXISTS (SELECT 1 FROM la JOIN accounts a USING (userid) WHERE a.uid_key = r.uid_key AND la.simid = s.simid AND la.complete = 1)
  GROUP BY r.uid_key
)
SELECT r.uid_key, r.region, r.department, r.tenure,
       CASE WHEN r.uid_key NOT IN (SELECT uid_key FROM accounts WHERE uid_key IS NOT NULL) THEN 'No Account' WHEN t.open_sims IS NULL THEN 'Completed'
            WHEN f.n_started > 0 THEN 'In Progress' ELSE 'Registered' END AS status,
       coalesce(f.n_started, 0) AS n_started, coalesce(f.n_completed, 0) AS n_completed, coalesce(t.open_sims, []) AS open_sims, f.last_completion
FROM roster_one r LEFT JOIN facts f USING (uid_key) LEFT JOIN todo t USING (uid_key)
