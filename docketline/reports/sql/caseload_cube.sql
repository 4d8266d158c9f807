-- uses: standing
SELECT grouping(procedimiento, juzgado, last_estado) AS rolled_up, procedimiento, juzgado, last_estado,
       count(*) AS n_cases, count(importe) AS n_priced, sum(importe) AS total_amount
FROM standing
GROUP BY CUBE (procedimiento, juzgado, last_estado)
HAVING count(*) > 0
