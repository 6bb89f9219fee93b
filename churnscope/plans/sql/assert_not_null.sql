WITH {not_null_counts}
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM null_counts WHERE null_rows > 0
