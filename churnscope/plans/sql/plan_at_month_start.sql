WITH {clean_rows},
months AS (
  SELECT m AS month_start
  FROM generate_series(TIMESTAMP '2026-04-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS t(m)
),
live AS (
  SELECT m.month_start, w.*,
         row_number() OVER (PARTITION BY m.month_start, w.account_id
                            ORDER BY w.started_at DESC, w.subscription_id DESC) AS rn
  FROM months m JOIN with_plan w
    ON w.started_at < m.month_start AND (w.ended_at IS NULL OR w.ended_at >= m.month_start)
   AND w.status <> 'paused'
)
SELECT month_start, account_id, subscription_id, plan_name, billing_cycle, price_usd
FROM live WHERE rn = 1
