-- uses: cases, master_latest
SELECT c.case_ref, procedimiento, s.estado AS last_estado, s.ts AS last_estado_ts,
       a.importe AS last_importe, a.ts AS last_importe_ts
FROM cases c
LEFT JOIN (SELECT * FROM master_latest WHERE kind = 'state') s USING (case_id)
LEFT JOIN (SELECT * FROM master_latest WHERE kind = 'amount') a USING (case_id)
