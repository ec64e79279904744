WITH {cohorts},
pr AS ({query:overall_pass_rates})
SELECT p.project, pr.simid, pr.simname, p.sim_order, pr.stat_order, pr.stat, pr.n, pr.total, pr.pct,
       sum(pr.pct) OVER (PARTITION BY p.project, pr.simid) AS total_pass_rate
FROM pr JOIN projects p ON p.simid = pr.simid
