WITH {current_subscriptions}
SELECT subscription_id, account_id, plan_id, status,
       timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
       timezone('UTC', updated_at) AS updated_at
FROM current_subs
