-- uses: steps
SELECT case_ref, juzgado, estado AS first_estado, ts AS first_ts,
       min(ts) FILTER (estado = 'Demanda') OVER (PARTITION BY case_id) AS demanda_ts
FROM steps
QUALIFY step_no = 1 AND estado <> 'Demanda'
