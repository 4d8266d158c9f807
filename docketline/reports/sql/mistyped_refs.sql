SELECT o.case_ref, CASE WHEN count(*) = 1 THEN min(m.case_ref) END AS likely_ref, count(*) AS n_candidates, staged_rows
FROM (SELECT case_ref, count(*) AS staged_rows FROM case_staging ANTI JOIN case_master USING (case_ref) GROUP BY ALL) o
JOIN (SELECT DISTINCT case_ref FROM case_master) m ON lower(trim(m.case_ref, ' ')) = lower(trim(o.case_ref, ' '))
GROUP BY o.case_ref, staged_rows
