-- uses: matched_cases, master_elements, staged_elements, master_latest, merged_latest
WITH added AS (
    SELECT case_ref, count(*) FILTER (kind = 'state') AS states, count(*) FILTER (kind = 'amount') AS amounts
    FROM (SELECT case_ref, kind, estado, importe, ts FROM staged_elements
          EXCEPT
          SELECT case_ref, kind, estado, importe, ts FROM master_elements)
    GROUP BY ALL
), repeated AS (
    SELECT case_id, count(*) - count(DISTINCT (kind, estado, importe, ts)) AS repeats FROM master_elements GROUP BY ALL
)
SELECT m.case_ref, coalesce(states, 0) AS states_added, coalesce(amounts, 0) AS amounts_added,
       coalesce(repeats, 0) AS repeats_removed, b.estado AS estado_before, a.estado AS estado_after
FROM matched_cases m
LEFT JOIN added USING (case_ref)
LEFT JOIN repeated USING (case_id)
LEFT JOIN (SELECT * FROM master_latest WHERE kind = 'state') b USING (case_id)
LEFT JOIN (SELECT * FROM merged_latest WHERE kind = 'state') a USING (case_id)
WHERE states > 0 OR amounts > 0 OR repeats > 0
