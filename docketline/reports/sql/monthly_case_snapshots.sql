-- uses: cases, steps, amounts
WITH moments AS (
    SELECT case_id, case_ref, juzgado,
           unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS moment
    FROM cases
)
SELECT moment::DATE AS snapshot_date, case_ref, juzgado, s.estado, s.ts AS estado_since, a.importe
FROM moments m
ASOF LEFT JOIN (SELECT case_id, ts, max(estado) AS estado FROM steps GROUP BY ALL) s
    ON m.case_id = s.case_id AND moment >= s.ts
ASOF LEFT JOIN (SELECT case_id, ts, max(importe) AS importe FROM amounts GROUP BY ALL) a
    ON m.case_id = a.case_id AND moment >= a.ts
WHERE s.ts IS NOT NULL OR a.ts IS NOT NULL
