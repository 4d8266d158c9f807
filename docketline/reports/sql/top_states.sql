-- uses: steps
SELECT grouping_level, procedimiento,
       row_number() OVER (PARTITION BY grouping_level, procedimiento ORDER BY n DESC, estado) AS state_rank,
       estado, n AS n_steps, n / sum(n) OVER (PARTITION BY grouping_level, procedimiento) AS share
FROM (SELECT 'procedure' AS grouping_level, procedimiento, estado, count(*) AS n FROM steps GROUP BY 2, 3
      UNION ALL
      SELECT 'all', NULL, estado, count(*) FROM steps GROUP BY 3)
QUALIFY state_rank <= 5
