WITH {cohorts},
eot AS ({query:engagement_over_time}),
pe AS ({query:project_engagement})
SELECT p.project, e.simid, e.simname, e.time_freq, e.dt, e.dt_char, e.n, e.total, e.pct, e.n_cum,
       CAST(coalesce((SELECT any_value(pe.total) FROM pe WHERE pe.project = p.project), 0) AS BIGINT) AS complete_any_sim
FROM eot e JOIN projects p ON p.simid = e.simid
