-- uses: cases
-- The distinct, dated, finite amounts of each case, numbered in time order.
SELECT *,
       row_number() OVER (PARTITION BY case_id ORDER BY ts, importe) AS amount_no,
       count(*) OVER (PARTITION BY case_id) AS n_amounts
FROM (SELECT DISTINCT case_id, case_ref, juzgado, e.importe AS importe, e.ts AS ts
      FROM (SELECT case_id, case_ref, juzgado, unnest(cuantia) AS e FROM cases))
WHERE isfinite(importe) AND ts IS NOT NULL
