-- uses: staged_elements, master_elements
WITH judged AS (
    SELECT s.*, CASE
        WHEN master_rows IS NULL THEN 'orphan'
        WHEN EXISTS (SELECT 1 FROM master_elements m
                     WHERE m.case_ref = s.case_ref AND m.kind = s.kind AND m.ts IS NOT DISTINCT FROM s.ts
                       AND m.estado IS NOT DISTINCT FROM s.estado AND m.importe IS NOT DISTINCT FROM s.importe)
            THEN 'merged'
        WHEN master_rows > 1 THEN 'conflict'
        WHEN first_ingested <= (SELECT max(started_at) FROM merge_runs WHERE outcome = 'succeeded') THEN 'missing'
        ELSE 'pending' END AS status
    FROM (SELECT case_ref, kind, estado, importe, ts, min(ingestion_timestamp) AS first_ingested
          FROM staged_elements GROUP BY ALL) s
    LEFT JOIN (SELECT case_ref, count(*) AS master_rows FROM case_master GROUP BY ALL) USING (case_ref)
)
SELECT date_trunc('month', first_ingested)::DATE AS ingestion_month, kind, status,
       count(*) AS n_elements, count(DISTINCT case_ref) AS n_refs
FROM judged
GROUP BY ALL
