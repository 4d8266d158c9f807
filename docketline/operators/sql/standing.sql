-- uses: cases, steps, amounts
-- Each case with its last step and last amount.
SELECT c.case_id, c.case_ref, c.procedimiento, c.juzgado, c.flow, c.is_alone,
       s.estado AS last_estado, s.ts AS last_ts, coalesce(s.n_steps, 0) AS n_steps, a.importe,
       coalesce(s.estado NOT IN ('Sentencia', 'Sentencia definitiva'), true) AS is_pending
FROM cases c
LEFT JOIN (SELECT * FROM steps WHERE step_no = n_steps) s USING (case_id)
LEFT JOIN (SELECT * FROM amounts WHERE amount_no = n_amounts) a USING (case_id)
