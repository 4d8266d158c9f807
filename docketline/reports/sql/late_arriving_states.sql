-- uses: staged_steps
SELECT *, max(ts) OVER (PARTITION BY case_ref ORDER BY epoch_us(first_ingested)
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_known_ts
FROM staged_steps
QUALIFY newest_known_ts > ts
