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
),
opening AS (
  SELECT month_start, plan_name, count(*) AS active_start FROM live WHERE rn = 1 GROUP BY 1, 2
),
ch AS (
  SELECT date_trunc('month', ended_at) AS month_start, plan_name, count(DISTINCT account_id) AS churned
  FROM with_plan
  WHERE status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end
    AND ended_at >= TIMESTAMP '2026-04-01' AND ended_at < TIMESTAMP '2026-10-01'
  GROUP BY 1, 2
),
joined AS (
  SELECT o.month_start, o.plan_name, CAST(o.active_start AS BIGINT) AS active_start,
         CAST(coalesce(ch.churned, 0) AS BIGINT) AS churned
  FROM opening o LEFT JOIN ch ON ch.month_start = o.month_start AND ch.plan_name = o.plan_name
)
SELECT month_start, strftime(month_start, '%b %Y') AS month_label, plan_name AS plan, active_start, churned,
       CAST(CASE WHEN active_start = 0 THEN NULL
            ELSE CAST((churned * 20000 + active_start) // (2 * active_start) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(20,2)) AS churn_rate
FROM joined ORDER BY 1, 3
