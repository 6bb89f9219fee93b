WITH {clean_rows},
churns AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ended_at, subscription_id) AS churn_seq
  FROM clean WHERE status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end
),
last_churn AS (
  SELECT * FROM churns WHERE ended_at <= TIMESTAMP '2026-09-30 12:00:00'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY churn_seq DESC) = 1
)
SELECT l.account_id, a.company_name, CASE churn_seq WHEN 1 THEN 'first_churn' ELSE 're_churn' END AS churn_type,
       churn_seq AS churn_count, l.ended_at AS last_churned_at, p.plan_name, p.billing_cycle, p.price_usd
FROM last_churn l
JOIN (SELECT DISTINCT account_id, company_name FROM clean_acc) a ON a.account_id = l.account_id
LEFT JOIN plans p ON p.plan_id = l.plan_id
WHERE NOT EXISTS (
  SELECT 1 FROM clean o WHERE o.account_id = l.account_id AND o.started_at <= TIMESTAMP '2026-09-30 12:00:00'
    AND (o.ended_at IS NULL OR o.ended_at > TIMESTAMP '2026-09-30 12:00:00'))
