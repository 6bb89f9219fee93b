-- The change feed applied to the snapshot: the latest version per subscription by
-- (date, snapshot before feed, change_id); a latest delete removes the row.
versions AS (
  SELECT subscription_id, account_id, plan_id, status, started_at, ended_at,
         updated_at AS version_at, 1 AS src, CAST(NULL AS BIGINT) AS change_id, 'snapshot' AS op
  FROM subscriptions
  UNION ALL
  SELECT subscription_id, account_id, plan_id, status, started_at, ended_at,
         changed_at, 0, change_id, op
  FROM subscription_changes
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY subscription_id ORDER BY version_at DESC, src DESC, change_id DESC NULLS LAST) AS rn
  FROM versions
),
current_subs AS (
  SELECT subscription_id, account_id, plan_id, status, started_at, ended_at, version_at AS updated_at
  FROM ranked WHERE rn = 1 AND op <> 'delete'
)
