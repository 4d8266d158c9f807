-- uses: steps, amounts
SELECT s.case_ref, step_no, estado, s.ts, a.importe, a.ts AS importe_ts
FROM steps s
ASOF LEFT JOIN (SELECT case_id, ts, max(importe) AS importe FROM amounts GROUP BY ALL) a
    ON s.case_id = a.case_id AND s.ts >= a.ts
