WITH {cohorts},
ts AS ({query:time_spent})
SELECT p.project, ts.simid, ts.simname, p.sim_order, ts.n, ts.total, ts.pct, ts.avg_cum_duration
FROM ts JOIN projects p ON p.simid = ts.simid WHERE ts.stat_order = 1
