-- The ten jobs with the most slot time since 2026-02-16 00:00:00.
SELECT rank::INTEGER AS rank, job_id, user_email, total_slot_ms, total_bytes_processed
FROM (SELECT row_number() OVER (ORDER BY total_slot_ms DESC NULLS LAST, job_id) AS rank, *
      FROM query_jobs WHERE creation_time >= TIMESTAMP '2026-02-16 00:00:00')
WHERE rank <= 10
