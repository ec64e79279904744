WITH {cohorts}
SELECT simid, questionid, orderid, question, answerid, answer, end_ts AS dt, total FROM (
  SELECT *, count(*) OVER (PARTITION BY questionid) AS total,
         row_number() OVER (PARTITION BY questionid ORDER BY end_ts DESC NULLS LAST, answerid DESC) AS rk
  FROM comments
) AS r WHERE rk <= 50
