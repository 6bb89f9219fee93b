WITH {clean_rows},
seq AS (
  SELECT account_id, subscription_id, ended_at,
         row_number() OVER (PARTITION BY account_id ORDER BY ended_at, subscription_id) AS s
  FROM clean WHERE status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end
)
SELECT CASE WHEN s = 1 THEN 'first_churn' ELSE 're_churn' END AS churn_type,
       CAST(count(DISTINCT account_id) AS BIGINT) AS total_accounts,
       min(ended_at) AS earliest_churn_date, max(ended_at) AS latest_churn_date
FROM seq
WHERE ended_at >= TIMESTAMP '2025-10-01' AND ended_at < TIMESTAMP '2026-10-01'
GROUP BY 1 ORDER BY 1
