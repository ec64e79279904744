WITH {cohorts}
SELECT l.logid, l.scoreid, arg_min(l.simid, l.id) AS simid, arg_min(l.userid, l.id) AS userid,
       any_value(k.skillname) AS skillname, any_value(k.bench) AS bench, max(l.value) AS value, count(*) AS n_rows
FROM sim_score_log l LEFT JOIN skills k ON k.scoreid = l.scoreid
GROUP BY l.logid, l.scoreid
