WITH {cohorts},
dated AS (SELECT simid, CAST(date_trunc('month', end_ts) AS DATE) AS month, answer FROM comments),
themed AS (
  SELECT *, unnest([
    {'theme': 'Praise', 'hit': regexp_matches(answer, 'great|helpful|excellent', 'i')},
    {'theme': 'Price', 'hit': regexp_matches(answer, 'price|budget', 'i')},
    {'theme': 'Trust without team', 'hit': regexp_matches(answer, 'trust', 'i') AND NOT regexp_matches(answer, 'team', 'i')},
    {'theme': 'Length', 'hit': regexp_matches(answer, 'too long', 'i')}
  ], recursive := true) FROM dated
)
SELECT theme, simid, month, count(*) FILTER (hit) AS n, count(*) AS total, 100.0 * count(*) FILTER (hit) / count(*) AS pct
FROM themed GROUP BY theme, simid, month
