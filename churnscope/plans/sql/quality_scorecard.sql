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
overlap_rows AS (
  SELECT account_id, subscription_id, started_at AS s, coalesce(ended_at, TIMESTAMP '2026-09-30 12:00:00') AS e FROM clean
),
overlap_n AS (
  SELECT count(*) AS k FROM overlap_rows a JOIN overlap_rows b
    ON a.account_id = b.account_id AND a.subscription_id < b.subscription_id AND greatest(a.s, b.s) < least(a.e, b.e)
),
leak_n AS (
  SELECT count(*) AS k FROM clean
  WHERE account_id IN (SELECT account_id FROM accounts
                       WHERE strpos(lower(company_name), 'test') > 0 OR strpos(lower(company_name), 'demo') > 0)
),
missing_n AS (SELECT count(*) FILTER (WHERE status = 'cancelled' AND ended_at IS NULL) AS k FROM clean),
spikes_n AS (SELECT count(*) AS k FROM monthly WHERE churned > 0 AND active_start > 0 AND churned * 100 > 15 * active_start),
orphan_n AS (
  SELECT count(DISTINCT account_id) AS k FROM clean_acc
  WHERE account_id NOT IN (SELECT account_id FROM subscriptions WHERE account_id IS NOT NULL)
),
b AS (
  SELECT count(*) FILTER (WHERE status = 'cancelled') AS c,
         count(*) FILTER (WHERE status = 'cancelled' AND is_plan_change_end) AS p
  FROM clean
),
pct AS (
  SELECT CASE WHEN c = 0 THEN NULL ELSE CAST((p * 2000 + c) // (2 * c) AS DECIMAL(20,0)) * 0.1 END AS pc FROM b
)
SELECT 'test_demo_leakage' AS check_name, CASE WHEN k = 0 THEN 'PASS' ELSE 'WARN' END AS result, CAST(k AS DOUBLE) AS check_value FROM leak_n
UNION ALL SELECT 'subscription_overlaps', CASE WHEN k = 0 THEN 'PASS' ELSE 'WARN' END, CAST(k AS DOUBLE) FROM overlap_n
UNION ALL SELECT 'missing_ended_at', CASE WHEN k = 0 THEN 'PASS' ELSE 'WARN' END, CAST(k AS DOUBLE) FROM missing_n
UNION ALL SELECT 'churn_spikes', CASE WHEN k = 0 THEN 'PASS' ELSE 'WARN' END, CAST(k AS DOUBLE) FROM spikes_n
UNION ALL SELECT 'plan_change_noise', 'PASS', CAST(pc AS DOUBLE) FROM pct
