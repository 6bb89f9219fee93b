WITH {clean_rows},
ev AS (
  SELECT account_id, subscription_id, ended_at FROM clean
  WHERE status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end
)
SELECT account_id, subscription_id, ended_at,
       row_number() OVER (PARTITION BY account_id ORDER BY ended_at, subscription_id) AS churn_seq,
       CASE WHEN row_number() OVER (PARTITION BY account_id ORDER BY ended_at, subscription_id) = 1
            THEN 'first_churn' ELSE 're_churn' END AS churn_type
FROM ev
