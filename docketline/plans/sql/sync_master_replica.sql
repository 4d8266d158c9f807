WITH snapshots AS (
    SELECT -1 AS side, * FROM case_master_prior UNION ALL SELECT 1, * FROM case_master
), facts AS (
    SELECT DISTINCT side, case_ref, 'state' AS kind, unnest(estado) AS state FROM snapshots
    UNION ALL BY NAME
    SELECT DISTINCT side, case_ref, 'amount' AS kind, unnest(cuantia) AS amount FROM snapshots
    UNION ALL BY NAME
    SELECT DISTINCT side, case_ref, 'attributes' AS kind, procedimiento, juzgado, fecha_creacion FROM snapshots
), differing AS (
    SELECT * EXCLUDE (side), sum(side) AS change FROM facts GROUP BY ALL HAVING change <> 0
)
SELECT case_ref, procedimiento, juzgado, fecha_creacion, len(estado) AS n_states, len(cuantia) AS n_amounts,
       CASE WHEN side < 0 THEN NULL
            WHEN case_ref IN (SELECT case_ref FROM case_master_prior) THEN 'update'
            ELSE 'insert' END AS change_type
FROM snapshots
WHERE (side > 0) = (case_ref IN (SELECT case_ref FROM differing))
