WITH {cohorts}
SELECT logid, simid, simid AS original_simid, userid, start_ts, end_ts, duration, complete, passed FROM cur
