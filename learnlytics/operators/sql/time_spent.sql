WITH {cohorts},
b AS (
  SELECT simid, cum_seconds, 1 AS stat_order FROM num WHERE attempt_rev = 1
  UNION ALL SELECT simid, cum_seconds, 2 FROM num WHERE attempt = 1
  UNION ALL SELECT simid, cum_seconds, 3 FROM num WHERE attempt = 2
  UNION ALL SELECT simid, cum_seconds, 4 FROM num WHERE attempt = 3
  UNION ALL SELECT simid, cum_seconds, 5 FROM num WHERE attempt_rev = 1 AND n_attempts >= 4
),
facts AS (SELECT simid, stat_order, count(*) AS n, median(cum_seconds) / 60.0 AS med FROM b GROUP BY ALL),
stats(stat_order, stat) AS (VALUES (1, 'All Attempts'), (2, 'Attempt 1'), (3, 'Attempt 2'), (4, 'Attempt 3'), (5, '4+ Attempts')),
spine AS (
  SELECT s.simid, s.simname, st.stat_order, st.stat, CAST(coalesce(f.n, 0) AS BIGINT) AS n, coalesce(f.med, 0.0) AS med
  FROM sims s CROSS JOIN stats st LEFT JOIN facts f ON f.simid = s.simid AND f.stat_order = st.stat_order
)
SELECT simid, simname, CAST(stat_order AS INTEGER) AS stat_order, stat, n,
       CAST(max(CASE WHEN stat_order = 1 THEN n END) OVER (PARTITION BY simid) AS BIGINT) AS total,
       CASE WHEN max(CASE WHEN stat_order = 1 THEN n END) OVER (PARTITION BY simid) > 0
            THEN 100.0 * n / max(CASE WHEN stat_order = 1 THEN n END) OVER (PARTITION BY simid) ELSE 0.0 END AS pct,
       CAST(med AS DOUBLE) AS avg_cum_duration
FROM spine
