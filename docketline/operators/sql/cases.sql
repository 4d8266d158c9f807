-- Each master row as a case with an id of its own.
SELECT *,
       row_number() OVER (ORDER BY case_ref, procedimiento, juzgado, fecha_creacion, estado, cuantia) AS case_id,
       CASE WHEN procedimiento = 'Verbal' THEN 'Verbal' ELSE 'Ordinario' END AS flow,
       count(*) OVER (PARTITION BY case_ref) = 1 AS is_alone
FROM case_master
