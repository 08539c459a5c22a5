SELECT s.*, coalesce(sn.d, NULL) AS pay_date
FROM sched s LEFT JOIN plan_snapped sn ON sn.rid = s.rid
