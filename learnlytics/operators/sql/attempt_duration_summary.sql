WITH {cohorts}
SELECT simid, label AS attempt, count(*) AS n, sum(duration) / 60.0 AS sum_minutes, min(duration) / 60.0 AS min_minutes,
       max(duration) / 60.0 AS max_minutes, avg(duration) / 60.0 AS mean_minutes,
       CAST(median(duration) AS DOUBLE) / 60.0 AS median_minutes
FROM fl WHERE duration IS NOT NULL GROUP BY simid, label
