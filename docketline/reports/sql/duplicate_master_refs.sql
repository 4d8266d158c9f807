SELECT case_ref, count(*) AS master_rows,
       count(DISTINCT (procedimiento, juzgado, cuantia, estado, fecha_creacion)) AS versions,
       (SELECT count(*) FROM case_staging s WHERE s.case_ref = m.case_ref) AS staged_rows,
       case_ref IN (SELECT case_ref FROM case_staging) AS blocks_merge
FROM case_master m
GROUP BY case_ref
HAVING master_rows > 1
