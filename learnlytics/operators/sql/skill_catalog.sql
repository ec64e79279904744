WITH {cohorts}
SELECT scoreid, simid, orderid, skillname, bench, hidden FROM visible_skills
