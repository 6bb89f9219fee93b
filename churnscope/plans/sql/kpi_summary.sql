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
avg_rate AS (
  SELECT CAST(CAST((2 * sum(CAST(coalesce(churn_rate_pct, 0) * 100 AS BIGINT)) + count(*)) // (2 * count(*))
                   AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS a
  FROM monthly
),
peak AS (
  SELECT strftime(cohort_month, '%b %y') AS lbl, CAST(coalesce(churn_rate_pct, 0) AS DECIMAL(20,2)) AS r
  FROM monthly ORDER BY coalesce(churn_rate_pct, 0) DESC, cohort_month LIMIT 1
),
ends AS (
  SELECT arg_min(active_start, cohort_month) AS f, arg_max(active_start, cohort_month) AS l FROM monthly
),
b AS (
  SELECT count(*) FILTER (WHERE status = 'cancelled') AS c,
         count(*) FILTER (WHERE status = 'cancelled' AND is_plan_change_end) AS p
  FROM clean
),
pct AS (
  SELECT CASE WHEN c = 0 THEN NULL ELSE CAST((p * 2000 + c) // (2 * c) AS DECIMAL(20,0)) * 0.1 END AS pc FROM b
)
SELECT avg_rate.a AS avg_churn_rate, peak.lbl AS peak_month_label, peak.r AS peak_churn_rate,
       ends.f AS first_active, ends.l AS active_now,
       CAST(CASE WHEN ends.f = 0 THEN NULL
            ELSE sign(ends.l - ends.f) * ((abs(ends.l - ends.f) * 200 + ends.f) // (2 * ends.f)) END AS BIGINT) AS growth_pct,
       CAST(pct.pc AS DECIMAL(20,1)) AS plan_change_pct
FROM avg_rate, peak, ends, pct
