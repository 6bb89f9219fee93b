WITH {clean_rows}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_rows,
       CAST(count(*) FILTER (WHERE status = 'cancelled' AND is_plan_change_end) AS BIGINT) AS plan_change_rows,
       CAST(count(*) FILTER (WHERE status = 'cancelled' AND NOT is_plan_change_end) AS BIGINT) AS true_churn_rows
FROM clean
