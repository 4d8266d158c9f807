-- uses: cases
SELECT case_id, case_ref FROM cases WHERE is_alone AND case_ref IN (SELECT case_ref FROM case_staging)
