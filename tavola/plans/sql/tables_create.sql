-- The columns of the four warehouse tables, with their Spark SQL types and partition flags.
SELECT * FROM (VALUES
  ('restaurant_snapshot', 'restaurant_id', 'int', false),
  ('restaurant_snapshot', 'restaurant_name', 'string', false),
  ('restaurant_snapshot', 'country_code', 'int', false),
  ('restaurant_snapshot', 'city', 'string', false),
  ('restaurant_snapshot', 'address', 'string', false),
  ('restaurant_snapshot', 'locality', 'string', false),
  ('restaurant_snapshot', 'locality_verbose', 'string', false),
  ('restaurant_snapshot', 'longitude', 'float', false),
  ('restaurant_snapshot', 'latitude', 'float', false),
  ('restaurant_snapshot', 'cuisines', 'string', false),
  ('restaurant_snapshot', 'average_cost_for_two', 'float', false),
  ('restaurant_snapshot', 'currency', 'string', false),
  ('restaurant_snapshot', 'has_table_booking', 'int', false),
  ('restaurant_snapshot', 'has_online_delivery', 'int', false),
  ('restaurant_snapshot', 'is_delivering_now', 'int', false),
  ('restaurant_snapshot', 'switch_to_order_menu', 'int', false),
  ('restaurant_snapshot', 'price_range', 'int', false),
  ('restaurant_snapshot', 'aggregate_rating', 'float', false),
  ('restaurant_snapshot', 'rating_text', 'string', false),
  ('restaurant_snapshot', 'votes', 'int', false),
  ('restaurant_snapshot', 'file_date', 'string', true),
  ('dim_country', 'country_code', 'int', false),
  ('dim_country', 'country', 'string', false),
  ('restaurant_summary', 'restaurant_id', 'int', false),
  ('restaurant_summary', 'restaurant_name', 'string', false),
  ('restaurant_summary', 'country_code', 'int', false),
  ('restaurant_summary', 'city', 'string', false),
  ('restaurant_summary', 'address', 'string', false),
  ('restaurant_summary', 'locality', 'string', false),
  ('restaurant_summary', 'locality_verbose', 'string', false),
  ('restaurant_summary', 'longitude', 'float', false),
  ('restaurant_summary', 'latitude', 'float', false),
  ('restaurant_summary', 'cuisines', 'string', false),
  ('restaurant_summary', 'average_cost_for_two', 'float', false),
  ('restaurant_summary', 'currency', 'string', false),
  ('restaurant_summary', 'has_table_booking', 'int', false),
  ('restaurant_summary', 'has_online_delivery', 'int', false),
  ('restaurant_summary', 'is_delivering_now', 'int', false),
  ('restaurant_summary', 'switch_to_order_menu', 'int', false),
  ('restaurant_summary', 'price_range', 'int', false),
  ('restaurant_summary', 'aggregate_rating', 'float', false),
  ('restaurant_summary', 'rating_text', 'string', false),
  ('restaurant_summary', 'votes', 'int', false),
  ('restaurant_summary', 'm_rating_colour', 'string', false),
  ('restaurant_summary', 'm_cuisines', 'string', false),
  ('restaurant_summary', 'create_datetime', 'string', false),
  ('restaurant_summary', 'user_id', 'int', false),
  ('restaurant_summary', 'p_filedate', 'string', true),
  ('restaurant_summary', 'p_country_name', 'string', true),
  ('run_log', 'job_id', 'bigint', false),
  ('run_log', 'job_step', 'string', false),
  ('run_log', 'spark_submit_command', 'string', false),
  ('run_log', 'job_start_time', 'timestamp', false),
  ('run_log', 'job_end_time', 'timestamp', false),
  ('run_log', 'job_status', 'string', false)
) AS t(table_name, column_name, data_type, is_partition)
