-- uses: standing
SELECT case_ref, procedimiento, juzgado, last_estado, last_ts,
       CASE WHEN last_estado = 'Sentencia definitiva' THEN 'closed'
            WHEN last_estado = 'Sentencia' THEN 'appealable'
            WHEN last_estado NOT IN ('Demanda', 'Contestación', 'Audiencia Previa', 'Vista', 'Juicio',
                                     'Recurso', 'Oposición a recurso') THEN 'unknown'
            ELSE 'open' END AS status
FROM standing
