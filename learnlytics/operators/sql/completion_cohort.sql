WITH {cohorts}
SELECT logid, simid, userid, start_ts, end_ts, duration, passed FROM cc
