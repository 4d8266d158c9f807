-- uses: staged_steps
SELECT time_bucket(INTERVAL 3 HOUR, ts) AS window_start, juzgado,
       count(*) AS n_steps, count(*) FILTER (estado IN ('Sentencia', 'Sentencia definitiva')) AS n_judgments
FROM staged_steps
LEFT JOIN (SELECT case_ref, min(juzgado) AS juzgado FROM case_master GROUP BY ALL) USING (case_ref)
GROUP BY ALL
