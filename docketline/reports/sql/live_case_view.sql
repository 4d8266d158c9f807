-- uses: cases, master_latest, merged_latest
SELECT c.case_ref, juzgado, own.estado AS master_estado, s.estado AS live_estado, s.ts AS live_estado_ts,
       a.importe AS live_importe,
       c.case_id IN (SELECT case_id FROM (SELECT case_id, kind, estado, importe, ts FROM merged_latest
                                          EXCEPT
                                          SELECT case_id, kind, estado, importe, ts FROM master_latest)) AS is_stale
FROM cases c
LEFT JOIN (SELECT * FROM master_latest WHERE kind = 'state') own USING (case_id)
LEFT JOIN (SELECT * FROM merged_latest WHERE kind = 'state') s USING (case_id)
LEFT JOIN (SELECT * FROM merged_latest WHERE kind = 'amount') a USING (case_id)
