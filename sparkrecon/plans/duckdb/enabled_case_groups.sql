-- Enabled test cases grouped by their 18 settings ('NOT APPL' as NULL), with sorted distinct checks.
SELECT nullif(source, 'NOT APPL') AS source, nullif(target, 'NOT APPL') AS target, nullif(source_type, 'NOT APPL') AS source_type, nullif(target_type, 'NOT APPL') AS target_type, nullif(source_db_name, 'NOT APPL') AS source_db_name, nullif(target_db_name, 'NOT APPL') AS target_db_name, nullif(source_schema_path, 'NOT APPL') AS source_schema_path, nullif(target_schema_path, 'NOT APPL') AS target_schema_path, nullif(source_transformation_query_path, 'NOT APPL') AS source_transformation_query_path, nullif(target_transformation_query_path, 'NOT APPL') AS target_transformation_query_path, nullif(key_col_list, 'NOT APPL') AS key_col_list, nullif(null_col_list, 'NOT APPL') AS null_col_list, nullif(unique_col_list, 'NOT APPL') AS unique_col_list, nullif(exclude_columns, 'NOT APPL') AS exclude_columns, nullif(dq_column, 'NOT APPL') AS dq_column, nullif(expected_values, 'NOT APPL') AS expected_values, nullif(min_val, 'NOT APPL') AS min_val, nullif(max_val, 'NOT APPL') AS max_val,
  list_sort(list_distinct(list(validation_type))) AS checks
FROM test_cases
WHERE execution_ind = 'Y'
GROUP BY ALL
