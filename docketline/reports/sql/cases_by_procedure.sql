SELECT procedimiento, count(*) AS n_cases, count(*) / (SELECT count(*) FROM case_master) AS share
FROM case_master
GROUP BY procedimiento
