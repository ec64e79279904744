WITH {cohorts},
g AS (SELECT questionid, answer, count(*) AS total FROM comments GROUP BY ALL)
SELECT questionid, answer, CAST(rk AS INTEGER) AS optionvalue, total FROM (
  SELECT *, row_number() OVER (PARTITION BY questionid ORDER BY total DESC, answer) AS rk FROM g
) AS r WHERE rk <= 20
