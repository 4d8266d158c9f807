-- uses: master_elements
SELECT * FROM master_elements
QUALIFY row_number() OVER (
    PARTITION BY case_id, kind ORDER BY ts DESC NULLS LAST, estado DESC NULLS LAST, importe DESC NULLS LAST) = 1
