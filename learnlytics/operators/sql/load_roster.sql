WITH {cohorts}
SELECT uid_key, uid, region, region_ord, department, tenure, tenure_ord FROM roster_one
