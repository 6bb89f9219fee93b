WITH {current_clean_rows},
seq AS (
  SELECT account_id, subscription_id, ended_at,
         row_number() OVER (PARTITION BY account_id ORDER BY ended_at, subscription_id) AS s
  FROM clean WHERE status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end
),
groups AS (
  SELECT CASE WHEN s = 1 THEN 'first_churn' ELSE 're_churn' END AS churn_type,
         CAST(count(DISTINCT account_id) AS BIGINT) AS total_accounts
  FROM seq
  WHERE ended_at >= TIMESTAMP '2026-01-01' AND ended_at < TIMESTAMP '2027-01-01'
  GROUP BY 1
)
SELECT churn_type, total_accounts,
       CAST(CAST((total_accounts * 2000 + sum(total_accounts) OVER ())
                 // (2 * sum(total_accounts) OVER ()) AS DECIMAL(20,0)) * 0.1 AS DECIMAL(20,1)) AS pct_of_total_churns
FROM groups ORDER BY 1
