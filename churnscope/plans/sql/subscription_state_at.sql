WITH versions AS (
  SELECT subscription_id, account_id, plan_id, status, started_at, ended_at, updated_at AS dated, 'snapshot' AS op, 1 AS source, NULL::BIGINT AS change_id
  FROM subscriptions
  UNION ALL
  SELECT subscription_id, account_id, plan_id, status, started_at, ended_at, changed_at, op, 0, change_id
  FROM subscription_changes
),
instants AS (
  SELECT subscription_id, received_at AS at_time FROM subscription_changes
  UNION
  SELECT subscription_id, started_at FROM subscriptions
),
found AS (
  SELECT i.subscription_id, i.at_time, v.* EXCLUDE (subscription_id)
  FROM instants i LEFT JOIN versions v ON v.subscription_id = i.subscription_id AND v.dated <= i.at_time
  QUALIFY row_number() OVER (PARTITION BY i.subscription_id, i.at_time ORDER BY dated DESC NULLS LAST, source DESC, change_id DESC) = 1
)
SELECT f.subscription_id, timezone('UTC', f.at_time) AS at_time, v.account_id, v.plan_id, v.status, timezone('UTC', v.started_at) AS started_at,
       timezone('UTC', v.ended_at) AS ended_at, timezone('UTC', v.dated) AS valid_from
FROM found f LEFT JOIN found v ON v.subscription_id = f.subscription_id AND v.at_time = f.at_time AND v.op <> 'delete'
