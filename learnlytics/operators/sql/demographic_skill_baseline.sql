WITH {cohorts}
SELECT s.simid, s.orderid, s.skillname, 'First Attempt' AS attempt, d.region, d.department, d.tenure,
       count(*) AS _n, sum(s.value) AS _tot
FROM first_scores s JOIN demo d ON d.userid = s.userid
WHERE d.region IS NOT NULL AND d.department IS NOT NULL AND d.tenure IS NOT NULL
GROUP BY s.simid, s.orderid, s.skillname, d.region, d.department, d.tenure
