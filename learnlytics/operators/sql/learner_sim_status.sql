WITH {cohorts}
SELECT c.simid, c.userid,
       CAST(count(*) AS BIGINT) AS n_attempts,
       CAST(count(*) FILTER (WHERE complete = 1) AS BIGINT) AS n_completed,
       CAST(max(passed) AS INTEGER) AS passed,
       min(start_ts) AS first_start,
       min(CASE WHEN complete = 1 THEN end_ts END) AS first_completion,
       max(CASE WHEN complete = 1 AND end_ts IS NOT NULL THEN end_ts ELSE start_ts END) AS last_activity,
       coalesce(sum(stored_duration), 0) / 60.0 AS total_minutes
FROM cur c
WHERE c.userid IN (SELECT userid FROM learners)
GROUP BY c.simid, c.userid
