WITH {clean_rows},
b AS (
  SELECT count(*) FILTER (WHERE status = 'cancelled') AS c,
         count(*) FILTER (WHERE status = 'cancelled' AND is_plan_change_end) AS p,
         count(*) FILTER (WHERE status = 'cancelled' AND NOT is_plan_change_end) AS t
  FROM clean
),
pct AS (
  SELECT *, CASE WHEN c = 0 THEN NULL ELSE CAST((p * 2000 + c) // (2 * c) AS DECIMAL(20,0)) * 0.1 END AS pc FROM b
)
SELECT CAST(c AS BIGINT) AS cancelled_rows, CAST(p AS BIGINT) AS plan_change_rows, CAST(t AS BIGINT) AS true_churn_rows,
       CAST(pc AS DECIMAL(20,1)) AS plan_change_pct, CAST(100 - pc AS DECIMAL(20,1)) AS true_churn_pct
FROM pct
