WITH {cohorts}
SELECT logid, simid, userid, start_ts, end_ts, duration, complete, passed, languageid, dt,
       CAST(NULL AS VARCHAR) AS reason
FROM cur
WHERE NOT coalesce(end_ts < start_ts, false)
  AND simid IN (SELECT simid FROM simulation)
  AND userid IN (SELECT userid FROM users)
