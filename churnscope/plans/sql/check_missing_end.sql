WITH {clean_rows},
n AS (SELECT count(*) FILTER (WHERE status = 'cancelled' AND ended_at IS NULL) AS k FROM clean)
SELECT 'missing_ended_at' AS check_name, CAST(k AS BIGINT) AS null_ended_at_count,
       CASE WHEN k > 0 THEN 'FAIL' ELSE 'PASS' END AS result
FROM n
