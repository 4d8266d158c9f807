-- uses: steps
-- Each filed case with its first judgment from the filing on.
SELECT f.case_id, f.juzgado, f.flow, f.filed_ts, min(j.ts) AS judged_ts
FROM (SELECT case_id, juzgado, flow, min(ts) AS filed_ts FROM steps WHERE estado = 'Demanda' GROUP BY ALL) f
LEFT JOIN (SELECT * FROM steps WHERE estado = 'Sentencia') j ON j.case_id = f.case_id AND j.ts >= f.filed_ts
GROUP BY ALL
