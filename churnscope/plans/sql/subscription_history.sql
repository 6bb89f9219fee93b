WITH versions AS (
  SELECT DISTINCT subscription_id, account_id, plan_id, status, started_at, ended_at, updated_at AS dated,
         'snapshot' AS op, 1 AS source, NULL::BIGINT AS change_id
  FROM subscriptions
  UNION ALL
  SELECT DISTINCT subscription_id, account_id, plan_id, status, started_at, ended_at, changed_at, op, 0, change_id
  FROM subscription_changes
),
counted AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY subscription_id, dated ORDER BY source DESC, change_id DESC) = 1
),
periods AS (SELECT *, lead(dated) OVER (PARTITION BY subscription_id ORDER BY dated) AS until FROM counted)
SELECT subscription_id, account_id, plan_id, status, timezone('UTC', started_at) AS started_at,
       timezone('UTC', ended_at) AS ended_at, timezone('UTC', dated) AS valid_from, timezone('UTC', until) AS valid_to
FROM periods WHERE op <> 'delete'
