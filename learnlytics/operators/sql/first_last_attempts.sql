WITH {cohorts}
SELECT logid, simid, userid, label AS attempt, n_attempts FROM fl
