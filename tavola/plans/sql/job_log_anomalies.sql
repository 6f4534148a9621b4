-- Distinct run-log rows with at least one problem, and the problem codes.
WITH g AS (
  SELECT job_id, job_step, spark_submit_command, job_start_time, job_end_time, job_status, count(*) AS n
  FROM job_runs GROUP BY ALL
),
p AS (
  SELECT *, list_filter([
      CASE WHEN job_start_time IS NULL THEN 'no_start' END,
      CASE WHEN job_end_time IS NULL THEN 'no_end' END,
      CASE WHEN job_end_time < job_start_time THEN 'end_before_start' END,
      CASE WHEN job_status IS NULL OR job_status NOT IN ('SUCCEEDED', 'FAILED') THEN 'bad_status' END,
      CASE WHEN n > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS problems
  FROM g
)
SELECT job_id, job_step, spark_submit_command, job_start_time, job_end_time, job_status, problems
FROM p WHERE len(problems) > 0
