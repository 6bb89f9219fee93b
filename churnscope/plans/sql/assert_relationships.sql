SELECT 'account_id' AS child_column, account_id AS child_value, CAST(count(*) AS BIGINT) AS child_rows
FROM subscriptions s
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = s.account_id)
GROUP BY account_id
UNION ALL
SELECT 'plan_id', plan_id, count(*)
FROM subscriptions s
WHERE plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = s.plan_id)
GROUP BY plan_id
