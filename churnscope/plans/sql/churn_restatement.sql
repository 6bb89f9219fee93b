WITH months AS (
  SELECT m AS month_start, m + INTERVAL 1 MONTH AS next_month
  FROM generate_series(TIMESTAMP '2026-10-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS t(m)
),
sides AS (
  SELECT month_start, next_month, 'reported' AS side, next_month AS known_until FROM months
  UNION ALL
  SELECT month_start, next_month, 'restated', NULL FROM months
),
versions AS (
  SELECT month_start, next_month, side, subscription_id, account_id, status, started_at, ended_at, updated_at AS dated, 1 AS source, NULL::BIGINT AS change_id, 'snapshot' AS op
  FROM sides, subscriptions
  UNION ALL
  SELECT month_start, next_month, side, subscription_id, account_id, status, started_at, ended_at, changed_at, 0, change_id, op
  FROM sides JOIN subscription_changes ON known_until IS NULL OR timezone('UTC', received_at) < known_until
),
latest AS (
  SELECT month_start, next_month, side, account_id, status, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at
  FROM (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY month_start, side, subscription_id ORDER BY dated DESC, source DESC, change_id DESC) = 1
  ) WHERE op <> 'delete'
),
starts AS (SELECT DISTINCT month_start, side, account_id, started_at FROM latest),
customers AS (
  SELECT DISTINCT account_id FROM accounts WHERE strpos(lower(company_name), 'test') = 0 AND strpos(lower(company_name), 'demo') = 0
),
active AS (
  SELECT month_start, side, count(DISTINCT account_id) AS n FROM latest SEMI JOIN customers USING (account_id)
  WHERE started_at < month_start AND (ended_at IS NULL OR ended_at >= month_start) AND status <> 'paused'
  GROUP BY ALL
),
churned AS (
  SELECT l.month_start, l.side, count(DISTINCT l.account_id) AS n
  FROM latest l SEMI JOIN customers USING (account_id)
  LEFT JOIN starts s ON s.month_start = l.month_start AND s.side = l.side AND s.account_id = l.account_id AND s.started_at = l.ended_at
  WHERE status = 'cancelled' AND ended_at >= l.month_start AND ended_at < next_month AND s.account_id IS NULL
  GROUP BY ALL
),
figures AS (
  SELECT month_start, coalesce(max(a.n) FILTER (side = 'reported'), 0) AS a0, coalesce(max(c.n) FILTER (side = 'reported'), 0) AS c0,
         coalesce(max(a.n) FILTER (side = 'restated'), 0) AS a1, coalesce(max(c.n) FILTER (side = 'restated'), 0) AS c1
  FROM sides LEFT JOIN active a USING (month_start, side) LEFT JOIN churned c USING (month_start, side)
  GROUP BY ALL
)
SELECT month_start AS cohort_month, a0 AS reported_active, c0 AS reported_churned,
       CAST(CASE WHEN a0 > 0 THEN ((c0 * 20000 + a0) // (2 * a0)) * 0.01 END AS DECIMAL(20,2)) AS reported_rate_pct,
       a1 AS restated_active, c1 AS restated_churned,
       CAST(CASE WHEN a1 > 0 THEN ((c1 * 20000 + a1) // (2 * a1)) * 0.01 END AS DECIMAL(20,2)) AS restated_rate_pct,
       c1 - c0 AS churned_change
FROM figures ORDER BY 1
