-- Daily query count, terabytes and cost per user since 2026-01-18 00:00:00.
SELECT creation_time::DATE AS query_date, user_email, count(*)::BIGINT AS query_count,
       coalesce(sum(total_bytes_processed), 0)::DOUBLE / 1e12 AS tb_processed,
       coalesce(sum(total_bytes_processed), 0)::DOUBLE / 1e12 * 5.0 AS estimated_cost_usd
FROM query_jobs
WHERE job_type = 'QUERY' AND creation_time >= TIMESTAMP '2026-01-18 00:00:00'
GROUP BY 1, 2
