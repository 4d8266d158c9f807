-- uses: standing
SELECT was.juzgado AS from_juzgado, s.juzgado AS to_juzgado,
       count(*) AS n_cases, count(*) FILTER (is_pending) AS n_pending
FROM (SELECT * FROM case_master_prior QUALIFY count(*) OVER (PARTITION BY case_ref) = 1) was
JOIN standing s USING (case_ref)
WHERE is_alone AND was.juzgado IS DISTINCT FROM s.juzgado
GROUP BY ALL
