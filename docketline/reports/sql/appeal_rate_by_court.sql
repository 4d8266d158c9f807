-- uses: steps
WITH judged AS (
    SELECT case_id, juzgado,
           coalesce(max(ts) FILTER (estado = 'Recurso') > min(ts) FILTER (estado = 'Sentencia'), false) AS appealed
    FROM steps
    GROUP BY case_id, juzgado
    HAVING bool_or(estado = 'Sentencia')
)
SELECT juzgado, count(*) AS n_judged, count(*) FILTER (appealed) AS n_appealed, avg(appealed::INT) AS appeal_rate,
       (SELECT avg(appealed::INT) FROM judged) AS overall_rate
FROM judged
GROUP BY juzgado
