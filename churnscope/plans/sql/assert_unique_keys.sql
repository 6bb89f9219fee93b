SELECT 'plans' AS table_name, 'plan_id' AS column_name, plan_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM plans WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', 'account_id', account_id, count(*)
FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions', 'subscription_id', subscription_id, count(*)
FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
