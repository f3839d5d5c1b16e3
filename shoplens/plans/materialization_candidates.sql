-- Query shapes run at least twice since 2026-01-18 00:00:00, with users and cost.
WITH shaped AS (
    SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               query_text, '/\*.*?\*/', ' ', 'gs'), '''[^'']*''', '?', 'g'), '[0-9]+', '?', 'g'), '[ \t\r\n]+', ' ', 'g') AS shape, *
    FROM query_jobs
    WHERE job_type = 'QUERY' AND creation_time >= TIMESTAMP '2026-01-18 00:00:00'
)
SELECT lower(trim(shape)) AS query_shape, count(*) AS runs, count(DISTINCT lower(user_email)) AS users,
       coalesce(sum(total_bytes_processed), 0)::DOUBLE / 1e12 AS tb_processed,
       coalesce(sum(total_bytes_processed), 0)::DOUBLE / 1e12 * 5.0 AS estimated_cost_usd
FROM shaped GROUP BY 1 HAVING count(*) >= 2
