WITH {cohorts}
SELECT * FROM demo
