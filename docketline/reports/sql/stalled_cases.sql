-- uses: steps
SELECT case_ref, juzgado, estado AS last_estado, ts AS last_ts,
       (epoch_us(TIMESTAMP '2025-03-01') - epoch_us(ts)) / 86400e6 AS idle_days
FROM steps
WHERE ts <= TIMESTAMP '2025-03-01'
QUALIFY step_no = max(step_no) OVER (PARTITION BY case_id)
    AND estado NOT IN ('Sentencia', 'Sentencia definitiva') AND idle_days > 30
