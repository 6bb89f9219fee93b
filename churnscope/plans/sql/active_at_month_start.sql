WITH {clean_rows},
months AS (
  SELECT m AS month_start
  FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS t(m)
)
SELECT m.month_start, c.subscription_id, c.account_id, c.plan_id, c.status
FROM months m JOIN clean c
  ON c.started_at < m.month_start AND (c.ended_at IS NULL OR c.ended_at >= m.month_start)
 AND c.status <> 'paused'
