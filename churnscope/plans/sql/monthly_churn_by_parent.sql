WITH {clean_rows},
-- Rows re-keyed to the parent customer (one level); the plan-change test compares
-- rows of the same customer.
keyed AS (
  SELECT c.*, coalesce(a.parent_account_id, a.account_id) AS customer_id
  FROM clean c JOIN (SELECT DISTINCT account_id, parent_account_id FROM clean_acc) a USING (account_id)
),
by_customer AS (
  SELECT k.*,
         (k.ended_at IS NOT NULL AND EXISTS (
            SELECT 1 FROM keyed x WHERE x.customer_id = k.customer_id AND x.started_at = k.ended_at
         )) AS customer_flag
  FROM keyed k
),
months AS (
  SELECT m AS month_start, m + INTERVAL 1 MONTH AS next_month
  FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS t(m)
),
act AS (
  SELECT m.month_start, count(DISTINCT c.customer_id) AS n
  FROM months m JOIN by_customer c
    ON c.started_at < m.month_start AND (c.ended_at IS NULL OR c.ended_at >= m.month_start)
   AND c.status <> 'paused'
  GROUP BY 1
),
chu AS (
  SELECT m.month_start, count(DISTINCT c.customer_id) AS n
  FROM months m JOIN by_customer c
    ON c.status = 'cancelled' AND c.ended_at IS NOT NULL AND NOT c.customer_flag
   AND c.ended_at >= m.month_start AND c.ended_at < m.next_month
  GROUP BY 1
),
counts AS (
  SELECT m.month_start, CAST(coalesce(a.n, 0) AS BIGINT) AS active_start, CAST(coalesce(h.n, 0) AS BIGINT) AS churned
  FROM months m LEFT JOIN act a USING (month_start) LEFT JOIN chu h USING (month_start)
  WHERE EXISTS (SELECT 1 FROM by_customer)
)
SELECT month_start AS cohort_month, active_start, churned,
       CAST(CASE WHEN active_start = 0 THEN NULL
            ELSE CAST((churned * 20000 + active_start) // (2 * active_start) AS DECIMAL(20,0)) * 0.01 END
            AS DECIMAL(20,2)) AS churn_rate_pct
FROM counts ORDER BY 1
