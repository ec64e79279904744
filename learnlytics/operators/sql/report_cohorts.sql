sims AS (
  SELECT CAST(simid AS BIGINT) AS simid,
         regexp_replace(name, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS simname,
         CAST(row_number() OVER (ORDER BY simid) - 1 AS INTEGER) AS sim_order
  FROM simulation
),
projects AS (
  SELECT project, simid,
         CAST(row_number() OVER (PARTITION BY project ORDER BY simid) - 1 AS INTEGER) AS sim_order
  FROM (
    SELECT regexp_replace(simname, '\s+(II|III|IV|V|VI|VII|VIII|IX|X)$', '') AS project, simid FROM sims
  ) AS p
),
skills AS (
  SELECT CAST(scoreid AS BIGINT) AS scoreid, CAST(simid AS BIGINT) AS simid, CAST(orderid AS INTEGER) AS orderid,
         CASE WHEN lower(lbl) LIKE '%overall performance%' THEN 'Overall Performance' ELSE lbl END AS skillname,
         CASE WHEN bench > 0 THEN CAST(bench AS DOUBLE) END AS bench,
         CAST(hidden AS INTEGER) AS hidden
  FROM (
    SELECT *, regexp_replace(replace(label, chr(8203), ''), '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS lbl
    FROM score
  ) AS s
  WHERE simid IN (SELECT simid FROM sims)
),
visible_skills AS (
  SELECT * FROM skills WHERE coalesce(hidden, 0) <> 1
),
cur AS (
  SELECT logid, simid, userid, start AS start_ts, "end" AS end_ts,
         coalesce(duration, CASE WHEN "end" IS NOT NULL
                                 THEN CAST(trunc((epoch_us("end") - epoch_us(start)) / 1000000.0) AS BIGINT) END) AS duration,
         user_sim_log.duration AS stored_duration,
         CAST(coalesce(hex(complete) = '01', false) AS INTEGER) AS complete,
         CAST(coalesce(hex("pass") = '01', false) AS INTEGER) AS passed,
         assess, languageid, dt
  FROM user_sim_log
  QUALIFY row_number() OVER (PARTITION BY logid ORDER BY dt DESC) = 1
),
learners AS (
  SELECT userid, uid, groupid FROM users WHERE roleid = 1
),
la AS (
  SELECT * REPLACE (stored_duration AS duration) FROM cur
  WHERE userid IN (SELECT userid FROM learners) AND simid IN (SELECT simid FROM sims)
),
ac AS (
  SELECT * EXCLUDE (first_d) FROM (
    SELECT *, min(CAST(start_ts AS DATE)) OVER (PARTITION BY simid, userid) AS first_d
    FROM la
    WHERE (CASE WHEN complete = 1 AND end_ts IS NOT NULL THEN CAST(end_ts AS DATE) ELSE CAST(start_ts AS DATE) END)
          <= DATE '2026-07-31'
  ) AS k
  WHERE first_d >= DATE '2023-01-01'
),
cc AS (
  SELECT * EXCLUDE (first_d) FROM (
    SELECT *, min(CAST(start_ts AS DATE)) OVER (PARTITION BY simid, userid) AS first_d
    FROM la
    WHERE complete = 1 AND coalesce(CAST(end_ts AS DATE), CAST(start_ts AS DATE)) <= DATE '2026-07-31'
  ) AS k
  WHERE first_d >= DATE '2023-01-01'
),
num AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY simid, userid ORDER BY end_ts ASC NULLS LAST, logid) AS INTEGER) AS attempt,
         CAST(row_number() OVER (PARTITION BY simid, userid ORDER BY end_ts DESC NULLS FIRST, logid DESC) AS INTEGER) AS attempt_rev,
         CAST(count(*) OVER (PARTITION BY simid, userid) AS INTEGER) AS n_attempts,
         sum(coalesce(duration, 0)) OVER (PARTITION BY simid, userid ORDER BY end_ts ASC NULLS LAST
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_seconds
  FROM cc
),
fl AS (
  SELECT *, CASE WHEN attempt = 1 THEN 'First Attempt' ELSE 'Last Attempt' END AS label
  FROM num
  WHERE attempt = 1 OR (attempt_rev = 1 AND n_attempts >= 2)
),
ans_cc AS (
  SELECT a.answerid, a.questionid, a.logid, c.userid, a.yesno, a.optionid, a.answer, c.end_ts
  FROM quiz_answer a JOIN cc c ON c.logid = a.logid
),
comments AS (
  SELECT k.*, q.simid, CAST(q.orderid AS INTEGER) AS orderid, q.question FROM (
    SELECT answerid, questionid, logid, userid, end_ts, txt AS answer FROM (
      SELECT *, regexp_replace(answer, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS txt
      FROM ans_cc
      WHERE answer IS NOT NULL
        AND questionid IN (SELECT questionid FROM quiz_question WHERE typeid = 4 AND simid IN (SELECT simid FROM sims))
    ) AS c
    WHERE strlen(txt) >= 4 AND regexp_matches(txt, '[\p{L}\p{N}]')
    QUALIFY row_number() OVER (PARTITION BY questionid, userid ORDER BY end_ts ASC NULLS LAST, logid, answerid) = 1
  ) AS k JOIN quiz_question q ON q.questionid = k.questionid
),
roster_one AS (
  SELECT lower(regexp_replace(CAST(uid AS VARCHAR), '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')) AS uid_key,
         uid, region, region_ord, department, tenure, tenure_ord
  FROM roster
  WHERE lower(regexp_replace(CAST(uid AS VARCHAR), '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g')) <> ''
  QUALIFY row_number() OVER (
    PARTITION BY lower(regexp_replace(CAST(uid AS VARCHAR), '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g'))
    ORDER BY region ASC NULLS LAST, department ASC NULLS LAST, tenure ASC NULLS LAST, uid, region_ord, tenure_ord) = 1
),
demo AS (
  SELECT f.userid, u.uid, f.languageid, r.region, r.region_ord, r.department, r.tenure, r.tenure_ord
  FROM (
    SELECT userid, languageid FROM la WHERE complete = 1
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY coalesce(end_ts, start_ts), logid) = 1
  ) AS f
  JOIN users u ON u.userid = f.userid
  JOIN roster_one r ON r.uid_key = lower(regexp_replace(u.uid, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g'))
),
first_scores AS (
  SELECT a.simid, a.userid, k.orderid, k.skillname, max(sc.value) AS value
  FROM (SELECT logid, simid, userid FROM fl WHERE label = 'First Attempt') AS a
  JOIN (SELECT logid, scoreid, max(value) AS value FROM sim_score_log GROUP BY logid, scoreid) AS sc ON sc.logid = a.logid
  JOIN visible_skills k ON k.scoreid = sc.scoreid AND k.simid = a.simid
  WHERE sc.value IS NOT NULL GROUP BY ALL
),
