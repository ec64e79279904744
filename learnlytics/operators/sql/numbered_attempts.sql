WITH {cohorts}
SELECT logid, simid, userid, attempt, attempt_rev, n_attempts, cum_seconds / 60.0 AS cum_minutes FROM num
