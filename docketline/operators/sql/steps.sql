-- uses: cases
-- The distinct, complete states of each case, numbered in time order.
SELECT *,
       row_number() OVER (PARTITION BY case_id ORDER BY ts, estado) AS step_no,
       count(*) OVER (PARTITION BY case_id) AS n_steps
FROM (SELECT DISTINCT case_id, case_ref, procedimiento, juzgado, flow, e.estado AS estado, e.ts AS ts
      FROM (SELECT * EXCLUDE (estado, cuantia), unnest(estado) AS e FROM cases))
WHERE estado IS NOT NULL AND ts IS NOT NULL
