-- uses: cases, merged_elements
SELECT c.case_ref, c.procedimiento, c.juzgado, c.fecha_creacion, m.kind, m.pos, m.estado, m.importe, m.ts
FROM cases c LEFT JOIN merged_elements m USING (case_id)
