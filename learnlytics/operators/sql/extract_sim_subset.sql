WITH per_sim AS (
  SELECT u.simid, count(*) AS n, trim(s.name) AS simname
  FROM user_sim_log u JOIN simulation s ON s.simid = u.simid
  GROUP BY u.simid, s.name
),
most AS (SELECT simid FROM per_sim ORDER BY n DESC, simid LIMIT 1),
least AS (SELECT simname FROM per_sim ORDER BY n ASC, simid LIMIT 1),
chosen AS (
  SELECT simid FROM simulation
  WHERE simid IN (SELECT simid FROM most) OR trim(name) IN (SELECT simname FROM least)
),
kept_questions AS (SELECT questionid FROM quiz_question WHERE simid IN (SELECT simid FROM chosen)),
counts AS (
  SELECT 'simulation' AS table_name, (SELECT count(*) FROM simulation WHERE simid IN (SELECT simid FROM chosen)) AS rows_kept
  UNION ALL SELECT 'score', (SELECT count(*) FROM score WHERE simid IN (SELECT simid FROM chosen))
  UNION ALL SELECT 'quiz_question', (SELECT count(*) FROM quiz_question WHERE simid IN (SELECT simid FROM chosen))
  UNION ALL SELECT 'scenario_docs', (SELECT count(*) FROM scenario_docs WHERE simid IN (SELECT simid FROM chosen))
  UNION ALL SELECT 'user_sim_log', (SELECT count(*) FROM user_sim_log WHERE simid IN (SELECT simid FROM chosen))
  UNION ALL SELECT 'explore_sim_log', (SELECT count(*) FROM explore_sim_log WHERE simid IN (SELECT simid FROM chosen))
  UNION ALL SELECT 'sim_score_log', (SELECT count(*) FROM sim_score_log WHERE simid IN (SELECT simid FROM chosen))
  UNION ALL SELECT 'user_dialogue_log', (SELECT count(*) FROM user_dialogue_log WHERE simid IN (SELECT simid FROM chosen))
  UNION ALL SELECT 'users', (SELECT count(*) FROM users WHERE userid IN (
      SELECT userid FROM user_sim_log WHERE simid IN (SELECT simid FROM chosen)))
  UNION ALL SELECT 'quiz_option', (SELECT count(*) FROM quiz_option WHERE questionid IN (SELECT questionid FROM kept_questions))
  UNION ALL SELECT 'quiz_answer', (SELECT count(*) FROM quiz_answer WHERE questionid IN (SELECT questionid FROM kept_questions))
)
SELECT table_name, CAST(rows_kept AS BIGINT) AS rows_kept FROM counts
