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
SELECT case_ref,
       CASE WHEN case_ref NOT IN (SELECT case_ref FROM case_master_prior) THEN 'insert'
            WHEN case_ref NOT IN (SELECT case_ref FROM case_master) THEN 'delete'
            ELSE 'update' END AS change_type,
       count(*) FILTER (kind = 'state' AND change > 0) AS states_added,
       count(*) FILTER (kind = 'state' AND change < 0) AS states_removed,
       count(*) FILTER (kind = 'amount' AND change > 0) AS amounts_added,
       count(*) FILTER (kind = 'amount' AND change < 0) AS amounts_removed,
       bool_or(kind = 'attributes') AS attributes_changed
FROM differing
GROUP BY case_ref
