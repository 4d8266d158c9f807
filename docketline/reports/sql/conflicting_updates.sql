-- uses: master_elements, staged_elements
SELECT case_ref, kind, ts, count(DISTINCT (estado, importe)) AS n_values,
       min(estado) AS min_estado, max(estado) AS max_estado, min(importe) AS min_importe, max(importe) AS max_importe,
       count(DISTINCT (estado, importe)) FILTER (case_id IS NOT NULL) > 1 AS in_master
FROM (SELECT * FROM master_elements UNION ALL BY NAME SELECT * FROM staged_elements)
WHERE ts IS NOT NULL AND (estado IS NOT NULL OR isfinite(importe))
GROUP BY ALL
HAVING n_values > 1
