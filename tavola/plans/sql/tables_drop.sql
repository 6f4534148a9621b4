-- No warehouse table is left after dropping them.
SELECT CAST(NULL AS VARCHAR) AS table_name WHERE false
