WITH {clean_rows},
b AS (
  SELECT count(*) FILTER (WHERE status = 'cancelled') AS c,
         count(*) FILTER (WHERE status = 'cancelled' AND is_plan_change_end) AS p,
         count(*) FILTER (WHERE status = 'cancelled' AND NOT is_plan_change_end) AS t
  FROM clean
)
SELECT 'plan_change_contamination' AS check_name, CAST(c AS BIGINT) AS total_cancelled,
       CAST(p AS BIGINT) AS plan_change_rows, CAST(t AS BIGINT) AS true_churn_rows,
       CAST(CASE WHEN c = 0 THEN NULL ELSE CAST((p * 20000 + c) // (2 * c) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(20,2)) AS pct_false_churn
FROM b
