-- uses: amounts
SELECT case_ref, juzgado, arg_min(importe, amount_no) AS first_importe, arg_max(importe, amount_no) AS last_importe,
       count(*) FILTER (importe <> previous) AS n_changes, first_importe - last_importe AS reduction,
       CASE WHEN first_importe > 0 THEN reduction / first_importe END AS reduction_share
FROM (SELECT *, lag(importe) OVER (PARTITION BY case_id ORDER BY amount_no) AS previous FROM amounts)
GROUP BY case_id, case_ref, juzgado
HAVING n_changes > 0
