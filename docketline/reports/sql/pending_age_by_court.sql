-- uses: steps
WITH pending AS (
    SELECT juzgado, (epoch_us(TIMESTAMP '2025-03-01') - epoch_us(min(ts))) / 86400e6 AS age
    FROM steps
    WHERE ts <= TIMESTAMP '2025-03-01'
    GROUP BY case_id, juzgado
    HAVING arg_max(estado, step_no) NOT IN ('Sentencia', 'Sentencia definitiva')
)
SELECT juzgado, count(*) AS n_pending,
       count(*) FILTER (age > 90) AS n_over_90_days, count(*) FILTER (age > 180) AS n_over_180_days,
       count(*) FILTER (age > 365) AS n_over_365_days, avg(age) AS mean_age_days, max(age) AS max_age_days
FROM pending
GROUP BY juzgado
