WITH {clean_rows},
months AS (
  SELECT m AS month_start, m + INTERVAL 1 MONTH AS next_month
  FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS t(m)
),
act AS (
  SELECT m.month_start, count(DISTINCT c.account_id) AS n
  FROM months m JOIN clean c
    ON c.started_at < m.month_start AND (c.ended_at IS NULL OR c.ended_at >= m.month_start)
   AND c.status <> 'paused'
  GROUP BY 1
),
chu AS (
  SELECT m.month_start, count(DISTINCT c.account_id) AS n
  FROM months m JOIN clean c
    ON c.status = 'cancelled' AND c.ended_at IS NOT NULL AND NOT c.is_plan_change_end
   AND c.ended_at >= m.month_start AND c.ended_at < m.next_month
  GROUP BY 1
),
counts AS (
  SELECT m.month_start, CAST(coalesce(a.n, 0) AS BIGINT) AS active_start, CAST(coalesce(h.n, 0) AS BIGINT) AS churned
  FROM months m LEFT JOIN act a USING (month_start) LEFT JOIN chu h USING (month_start)
  WHERE EXISTS (SELECT 1 FROM clean)
),
monthly AS (
  SELECT month_start AS cohort_month, active_start, churned,
       CAST(CASE WHEN active_start = 0 THEN NULL
            ELSE CAST((churned * 20000 + active_start) // (2 * active_start) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(20,2)) AS churn_rate_pct
FROM counts
),
ends AS (
  SELECT arg_min(active_start, cohort_month) AS first_active, arg_max(active_start, cohort_month) AS last_active
  FROM monthly
)
SELECT first_active, last_active, last_active - first_active AS active_change,
       CAST(CASE WHEN first_active = 0 THEN NULL
            ELSE sign(last_active - first_active)
                 * ((abs(last_active - first_active) * 200 + first_active) // (2 * first_active)) END AS BIGINT) AS growth_pct
FROM ends
