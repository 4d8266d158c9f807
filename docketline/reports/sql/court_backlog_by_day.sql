-- uses: steps
WITH day_ends AS (
    SELECT case_id, juzgado, ts::DATE AS since,
           arg_max(estado, step_no) NOT IN ('Sentencia', 'Sentencia definitiva') AS is_pending
    FROM steps
    GROUP BY case_id, juzgado, since
), spells AS (
    SELECT *, lead(since, 1, DATE 'infinity') OVER in_order AS until,
           lag(is_pending, 1, false) OVER in_order AS was_pending
    FROM day_ends
    WINDOW in_order AS (PARTITION BY case_id ORDER BY since)
), calendar AS (
    SELECT juzgado, unnest(generate_series(DATE '2024-01-01', DATE '2025-02-28', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT juzgado FROM case_master)
)
SELECT c.juzgado, backlog_date, count(*) FILTER (is_pending) AS backlog,
       count(*) FILTER (since = backlog_date AND is_pending AND NOT was_pending) AS n_entered,
       count(*) FILTER (since = backlog_date AND was_pending AND NOT is_pending) AS n_left
FROM calendar c
LEFT JOIN spells s ON s.juzgado IS NOT DISTINCT FROM c.juzgado AND since <= backlog_date AND backlog_date < until
GROUP BY ALL
