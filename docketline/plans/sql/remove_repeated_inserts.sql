SELECT case_ref, n_before - n_after AS rows_removed, n_after = 1 AS is_mergeable
FROM (SELECT case_ref, count(*) AS n_before FROM case_master GROUP BY ALL)
JOIN (SELECT case_ref, count(*) AS n_after FROM (SELECT DISTINCT * FROM case_master) GROUP BY ALL) USING (case_ref)
WHERE n_after < n_before
