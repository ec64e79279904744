WITH {cohorts},
pr AS ({query:practice_mode})
SELECT p.project, pr.simid, pr.simname, p.sim_order, pr.total, pr.n, pr.pct, pr.avg_practice_duration
FROM pr JOIN projects p ON p.simid = pr.simid
