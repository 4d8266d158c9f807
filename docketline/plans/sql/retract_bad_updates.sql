-- uses: cases, master_elements, staged_elements
WITH retracted AS (
    SELECT case_ref, kind, estado, importe, ts FROM staged_elements GROUP BY ALL
    HAVING min(ingestion_timestamp) >= '2025-02-10' AND max(ingestion_timestamp) < '2025-02-17'
    EXCEPT
    SELECT case_ref, 'state', e.estado, NULL, e.ts FROM (SELECT case_ref, unnest(estado) AS e FROM case_master_prior)
    EXCEPT
    SELECT case_ref, 'amount', NULL, e.importe, e.ts FROM (SELECT case_ref, unnest(cuantia) AS e FROM case_master_prior)
), judged AS (
    SELECT m.*, r.kind IS NOT NULL AS goes,
           row_number() OVER (
               PARTITION BY m.case_id ORDER BY m.ts NULLS FIRST, m.estado NULLS FIRST, m.importe NULLS FIRST) AS recency
    FROM master_elements m
    LEFT JOIN retracted r
           ON r.case_ref = m.case_ref AND r.kind = m.kind AND r.ts IS NOT DISTINCT FROM m.ts
          AND r.estado IS NOT DISTINCT FROM m.estado AND r.importe IS NOT DISTINCT FROM m.importe
    WHERE m.case_id IN (SELECT case_id FROM cases WHERE is_alone)
)
SELECT case_ref,
       count(*) FILTER (goes AND kind = 'state') AS states_removed,
       count(*) FILTER (goes AND kind = 'amount') AS amounts_removed,
       arg_max_null(estado, recency) FILTER (kind = 'state') AS estado_before,
       arg_max_null(estado, recency) FILTER (kind = 'state' AND NOT goes) AS estado_after,
       arg_max_null(importe, recency) FILTER (kind = 'amount') AS importe_before,
       arg_max_null(importe, recency) FILTER (kind = 'amount' AND NOT goes) AS importe_after
FROM judged
GROUP BY case_ref
HAVING bool_or(goes)
