-- Run-log rows ended after 2024-12-23 00:00 UTC: kept by a seven-day purge as of 2024-12-31.
SELECT * FROM job_runs WHERE job_end_time > TIMESTAMPTZ '2024-12-23 00:00:00+00'
