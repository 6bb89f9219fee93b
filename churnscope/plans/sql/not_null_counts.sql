-- Rows with NULL in each column the source declares NOT NULL.
null_counts AS (
  SELECT 'plans' AS table_name, 'plan_id' AS column_name, count(*) FILTER (WHERE plan_id IS NULL) AS null_rows FROM plans
  UNION ALL SELECT 'plans', 'plan_name', count(*) FILTER (WHERE plan_name IS NULL) FROM plans
  UNION ALL SELECT 'plans', 'billing_cycle', count(*) FILTER (WHERE billing_cycle IS NULL) FROM plans
  UNION ALL SELECT 'accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM accounts
  UNION ALL SELECT 'accounts', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM accounts
  UNION ALL SELECT 'subscriptions', 'subscription_id', count(*) FILTER (WHERE subscription_id IS NULL) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'plan_id', count(*) FILTER (WHERE plan_id IS NULL) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'status', count(*) FILTER (WHERE status IS NULL) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'started_at', count(*) FILTER (WHERE started_at IS NULL) FROM subscriptions
)
