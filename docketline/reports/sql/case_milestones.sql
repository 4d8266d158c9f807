-- uses: cases, steps
SELECT c.case_ref, c.procedimiento, c.juzgado,
       min(ts) FILTER (s.estado = 'Demanda') AS filed_ts,
       min(ts) FILTER (s.estado = 'Contestación') AS answered_ts,
       min(ts) FILTER (s.estado = 'Audiencia Previa') AS pretrial_ts,
       min(ts) FILTER (s.estado IN ('Vista', 'Juicio')) AS hearing_ts,
       min(ts) FILTER (s.estado = 'Sentencia') AS judgment_ts,
       min(ts) FILTER (s.estado = 'Recurso') AS appeal_ts,
       min(ts) FILTER (s.estado = 'Oposición a recurso') AS opposition_ts,
       min(ts) FILTER (s.estado = 'Sentencia definitiva') AS final_ts
FROM cases c LEFT JOIN steps s USING (case_id)
GROUP BY c.case_id, c.case_ref, c.procedimiento, c.juzgado
