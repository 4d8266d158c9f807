-- uses: standing
SELECT juzgado,
       row_number() OVER (PARTITION BY juzgado ORDER BY importe DESC, case_ref, last_estado NULLS FIRST) AS claim_rank,
       case_ref, last_estado, importe
FROM standing
WHERE is_pending AND importe IS NOT NULL
QUALIFY claim_rank <= 10
