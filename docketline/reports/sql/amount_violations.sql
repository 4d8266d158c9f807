-- uses: amounts
SELECT case_ref, ts, importe, lag(importe) OVER (PARTITION BY case_id ORDER BY ts, importe DESC) AS previous_importe,
       coalesce(importe > previous_importe, false) AS rises, importe < 0 AS is_negative
FROM amounts
QUALIFY rises OR is_negative
