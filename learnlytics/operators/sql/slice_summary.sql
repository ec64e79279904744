WITH {cohorts},
dsb AS ({query:demographic_skill_baseline}),
b AS (
  SELECT *, CASE WHEN region IN ('North', 'South') THEN '#0' WHEN region IN ('East', 'West') THEN '#1' ELSE region END AS bk
  FROM dsb
),
labels AS (SELECT bk, array_to_string(list_sort(list(DISTINCT region)), ' + ') AS bucket FROM b GROUP BY bk)
SELECT b.simid, b.orderid, b.skillname, l.bucket, CAST(sum(b._n) AS BIGINT) AS _n, sum(b._tot) AS _tot,
       sum(b._tot) / sum(b._n) AS _avg
FROM b JOIN labels l USING (bk)
GROUP BY b.simid, b.orderid, b.skillname, l.bucket
