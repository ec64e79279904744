WITH {cohorts},
hits AS (
  SELECT * FROM comments
  WHERE regexp_matches(answer, 'train|help|scenario', 'i') AND NOT regexp_matches(answer, 'too long', 'i')
)
SELECT questionid, answerid, answer, count(*) OVER (PARTITION BY questionid) AS n_matches FROM hits
