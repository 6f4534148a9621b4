-- Daily (UTC) run counts, outcomes and durations per ETL step, exact copies counted once.
WITH runs AS (SELECT DISTINCT * FROM job_runs WHERE job_start_time IS NOT NULL),
timed AS (
  SELECT *, CAST(timezone('UTC', job_start_time) AS DATE) AS day,
         CASE WHEN job_end_time IS NOT NULL AND job_end_time >= job_start_time
              THEN CAST(epoch(job_end_time) - epoch(job_start_time) AS DOUBLE) END AS secs
  FROM runs
)
SELECT day, job_step, count(*) AS runs,
       count(*) FILTER (WHERE job_status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE job_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE job_status IS NULL OR job_status NOT IN ('SUCCEEDED', 'FAILED')) AS other,
       avg(secs) AS mean_seconds, max(secs) AS max_seconds
FROM timed GROUP BY day, job_step
