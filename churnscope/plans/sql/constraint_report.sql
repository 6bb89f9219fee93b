WITH {not_null_counts},
rules AS (
  SELECT 'unique:plans.plan_id' AS rule_name,
         (SELECT count(*) FROM (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL
                                GROUP BY plan_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'unique:accounts.account_id',
         (SELECT count(*) FROM (SELECT account_id FROM accounts WHERE account_id IS NOT NULL
                                GROUP BY account_id HAVING count(*) > 1))
  UNION ALL SELECT 'unique:subscriptions.subscription_id',
         (SELECT count(*) FROM (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL
                                GROUP BY subscription_id HAVING count(*) > 1))
  UNION ALL SELECT 'not_null:' || table_name || '.' || column_name, null_rows FROM null_counts
  UNION ALL SELECT 'accepted:subscriptions.status',
         (SELECT count(*) FROM subscriptions WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'paused'))
  UNION ALL SELECT 'accepted:plans.billing_cycle',
         (SELECT count(*) FROM plans WHERE billing_cycle IS NOT NULL AND billing_cycle NOT IN ('monthly', 'annual'))
  UNION ALL SELECT 'relationship:subscriptions.account_id',
         (SELECT count(*) FROM subscriptions s WHERE account_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id))
  UNION ALL SELECT 'relationship:subscriptions.plan_id',
         (SELECT count(*) FROM subscriptions s WHERE plan_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = s.plan_id))
)
SELECT rule_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules
