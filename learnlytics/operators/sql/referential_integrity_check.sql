WITH refs AS (
  SELECT 'user_sim_log.simid' AS child, 'simulation.simid' AS parent, count(simid) AS n_rows,
         count(*) FILTER (WHERE simid IS NOT NULL AND simid NOT IN (SELECT simid FROM simulation)) AS n_orphans,
         count(*) FILTER (WHERE simid IS NULL) AS n_null FROM user_sim_log
  UNION ALL
  SELECT 'sim_score_log.simid', 'simulation.simid', count(simid),
         count(*) FILTER (WHERE simid IS NOT NULL AND simid NOT IN (SELECT simid FROM simulation)),
         count(*) FILTER (WHERE simid IS NULL) FROM sim_score_log
  UNION ALL
  SELECT 'user_dialogue_log.simid', 'simulation.simid', count(simid),
         count(*) FILTER (WHERE simid IS NOT NULL AND simid NOT IN (SELECT simid FROM simulation)),
         count(*) FILTER (WHERE simid IS NULL) FROM user_dialogue_log
  UNION ALL
  SELECT 'explore_sim_log.simid', 'simulation.simid', count(simid),
         count(*) FILTER (WHERE simid IS NOT NULL AND simid NOT IN (SELECT simid FROM simulation)),
         count(*) FILTER (WHERE simid IS NULL) FROM explore_sim_log
  UNION ALL
  SELECT 'score.simid', 'simulation.simid', count(simid),
         count(*) FILTER (WHERE simid IS NOT NULL AND simid NOT IN (SELECT simid FROM simulation)),
         count(*) FILTER (WHERE simid IS NULL) FROM score
  UNION ALL
  SELECT 'quiz_question.simid', 'simulation.simid', count(simid),
         count(*) FILTER (WHERE simid IS NOT NULL AND simid NOT IN (SELECT simid FROM simulation)),
         count(*) FILTER (WHERE simid IS NULL) FROM quiz_question
  UNION ALL
  SELECT 'user_sim_log.userid', 'users.userid', count(userid),
         count(*) FILTER (WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users)),
         count(*) FILTER (WHERE userid IS NULL) FROM user_sim_log
  UNION ALL
  SELECT 'explore_sim_log.userid', 'users.userid', count(userid),
         count(*) FILTER (WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users)),
         count(*) FILTER (WHERE userid IS NULL) FROM explore_sim_log
  UNION ALL
  SELECT 'quiz_answer.userid', 'users.userid', count(userid),
         count(*) FILTER (WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users)),
         count(*) FILTER (WHERE userid IS NULL) FROM quiz_answer
  UNION ALL
  SELECT 'sim_score_log.logid', 'user_sim_log.logid', count(logid),
         count(*) FILTER (WHERE logid IS NOT NULL AND logid NOT IN (SELECT logid FROM user_sim_log)),
         count(*) FILTER (WHERE logid IS NULL) FROM sim_score_log
  UNION ALL
  SELECT 'user_dialogue_log.logid', 'user_sim_log.logid', count(logid),
         count(*) FILTER (WHERE logid IS NOT NULL AND logid NOT IN (SELECT logid FROM user_sim_log)),
         count(*) FILTER (WHERE logid IS NULL) FROM user_dialogue_log
  UNION ALL
  SELECT 'quiz_answer.logid', 'user_sim_log.logid', count(logid),
         count(*) FILTER (WHERE logid IS NOT NULL AND logid NOT IN (SELECT logid FROM user_sim_log)),
         count(*) FILTER (WHERE logid IS NULL) FROM quiz_answer
  UNION ALL
  SELECT 'sim_score_log.scoreid', 'score.scoreid', count(scoreid),
         count(*) FILTER (WHERE scoreid IS NOT NULL AND scoreid NOT IN (SELECT scoreid FROM score)),
         count(*) FILTER (WHERE scoreid IS NULL) FROM sim_score_log
  UNION ALL
  SELECT 'quiz_option.questionid', 'quiz_question.questionid', count(questionid),
         count(*) FILTER (WHERE questionid IS NOT NULL AND questionid NOT IN (SELECT questionid FROM quiz_question)),
         count(*) FILTER (WHERE questionid IS NULL) FROM quiz_option
  UNION ALL
  SELECT 'quiz_answer.questionid', 'quiz_question.questionid', count(questionid),
         count(*) FILTER (WHERE questionid IS NOT NULL AND questionid NOT IN (SELECT questionid FROM quiz_question)),
         count(*) FILTER (WHERE questionid IS NULL) FROM quiz_answer
  UNION ALL
  SELECT 'quiz_answer.optionid', 'quiz_option.optionid', count(optionid),
         count(*) FILTER (WHERE optionid IS NOT NULL AND optionid NOT IN (SELECT optionid FROM quiz_option)),
         count(*) FILTER (WHERE optionid IS NULL) FROM quiz_answer
)
SELECT child, parent, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_orphans AS BIGINT) AS n_orphans,
       CAST(n_null AS BIGINT) AS n_null
FROM refs
