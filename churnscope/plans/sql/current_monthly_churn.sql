WITH {current_clean_rows},
months AS (
  SELECT m AS month_start, m + INTERVAL 1 MONTH AS next_month
  FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS t(m)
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
-- Exact mean of the unrounded rates of this and up to two earlier months, as a fraction.
framed AS (
  SELECT *,
    lag(churned, 1) OVER w AS c1, lag(active_start, 1) OVER w AS a1,
    lag(churned, 2) OVER w AS c2, lag(active_start, 2) OVER w AS a2
  FROM counts WINDOW w AS (ORDER BY month_start)
),
terms AS (
  SELECT *,
    CAST(CASE WHEN active_start > 0 THEN churned ELSE 0 END AS HUGEINT) AS n0,
    CAST(CASE WHEN active_start > 0 THEN active_start ELSE 1 END AS HUGEINT) AS d0,
    CAST(CASE WHEN coalesce(a1, 0) > 0 THEN c1 ELSE 0 END AS HUGEINT) AS n1,
    CAST(CASE WHEN coalesce(a1, 0) > 0 THEN a1 ELSE 1 END AS HUGEINT) AS d1,
    CAST(CASE WHEN coalesce(a2, 0) > 0 THEN c2 ELSE 0 END AS HUGEINT) AS n2,
    CAST(CASE WHEN coalesce(a2, 0) > 0 THEN a2 ELSE 1 END AS HUGEINT) AS d2,
    (CASE WHEN active_start > 0 THEN 1 ELSE 0 END + CASE WHEN coalesce(a1, 0) > 0 THEN 1 ELSE 0 END
     + CASE WHEN coalesce(a2, 0) > 0 THEN 1 ELSE 0 END) AS k
  FROM framed
)
SELECT month_start AS cohort_month, active_start, churned,
       CAST(CASE WHEN active_start = 0 THEN NULL
            ELSE CAST((churned * 20000 + active_start) // (2 * active_start) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(20,2)) AS churn_rate_pct,
       CAST(CASE WHEN k = 0 THEN NULL ELSE
         CAST(((n0 * d1 * d2 + n1 * d0 * d2 + n2 * d0 * d1) * 20000 + k * d0 * d1 * d2)
              // (2 * k * d0 * d1 * d2) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS churn_rate_3mo_avg
FROM terms ORDER BY 1
