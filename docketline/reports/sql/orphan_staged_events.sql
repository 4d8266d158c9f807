SELECT case_ref, count(*) AS staged_rows, sum(len(estado))::BIGINT AS n_states, sum(len(cuantia))::BIGINT AS n_amounts,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM case_staging ANTI JOIN case_master USING (case_ref)
GROUP BY ALL
