SELECT table_name, 'loaded' AS status, CAST(n AS BIGINT) AS rows_written, current_date AS checkpoint
FROM (
  SELECT 'simulation' AS table_name, count(*) AS n FROM simulation
  UNION ALL SELECT 'score', count(*) FROM score
  UNION ALL SELECT 'users', count(*) FROM users
  UNION ALL SELECT 'user_sim_log', count(*) FROM user_sim_log
  UNION ALL SELECT 'sim_score_log', count(*) FROM sim_score_log
  UNION ALL SELECT 'user_dialogue_log', count(*) FROM user_dialogue_log
  UNION ALL SELECT 'explore_sim_log', count(*) FROM explore_sim_log
  UNION ALL SELECT 'quiz_question', count(*) FROM quiz_question
  UNION ALL SELECT 'quiz_option', count(*) FROM quiz_option
  UNION ALL SELECT 'quiz_answer', count(*) FROM quiz_answer
  UNION ALL SELECT 'scenario_docs', count(*) FROM scenario_docs
) AS t
