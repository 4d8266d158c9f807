-- uses: cases, merged_latest
SELECT case_ref, procedimiento, juzgado, coalesce(s.n, 0) AS n_states, coalesce(a.n, 0) AS n_amounts,
       s.estado AS last_estado, s.ts AS last_estado_ts, a.importe AS last_importe
FROM cases
LEFT JOIN (SELECT * FROM merged_latest WHERE kind = 'state') s USING (case_id)
LEFT JOIN (SELECT * FROM merged_latest WHERE kind = 'amount') a USING (case_id)
