-- uses: steps, rules
WITH known AS (
    SELECT from_state AS name FROM rules UNION SELECT to_state FROM rules
)
SELECT estado,
       (SELECT min(name) FROM known
        WHERE lower(strip_accents(name)) = lower(strip_accents(trim(regexp_replace(estado, '[\s\p{Z}]+', ' ', 'g'))))
       ) AS likely_state,
       count(*) AS n_steps, min(ts) AS first_ts, max(ts) AS last_ts
FROM steps ANTI JOIN known ON name = estado
GROUP BY estado
