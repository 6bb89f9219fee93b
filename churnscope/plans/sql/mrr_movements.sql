WITH {clean_rows},
months AS (
  SELECT m AS month_start
  FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH) AS t(m)
),
revenue AS (
  SELECT month_start, account_id, sum(coalesce(price_usd, 0)) AS mrr
  FROM months JOIN with_plan
    ON started_at < month_start AND (ended_at IS NULL OR ended_at >= month_start) AND status <> 'paused'
  GROUP BY 1, 2
),
bridge AS (
  SELECT coalesce(o.month_start, c.month_start - INTERVAL 1 MONTH) AS month_start, o.mrr AS o, c.mrr AS c
  FROM revenue o FULL JOIN revenue c
    ON c.account_id = o.account_id AND c.month_start = o.month_start + INTERVAL 1 MONTH
),
totals AS (
  SELECT m.month_start, coalesce(sum(o), 0) AS opening, coalesce(sum(c) FILTER (o IS NULL), 0) AS fresh,
         coalesce(sum(c - o) FILTER (c > o), 0) AS up, coalesce(sum(o - c) FILTER (c < o), 0) AS down,
         coalesce(sum(o) FILTER (c IS NULL), 0) AS churned, coalesce(sum(c), 0) AS closing
  FROM months m LEFT JOIN bridge b ON b.month_start = m.month_start
  WHERE m.month_start < TIMESTAMP '2026-10-01'
  GROUP BY 1
)
SELECT month_start, CAST(opening AS DECIMAL(20,2)) AS opening_mrr, CAST(fresh AS DECIMAL(20,2)) AS new_mrr,
       CAST(up AS DECIMAL(20,2)) AS expansion_mrr, CAST(down AS DECIMAL(20,2)) AS contraction_mrr,
       CAST(churned AS DECIMAL(20,2)) AS churned_mrr, CAST(closing AS DECIMAL(20,2)) AS closing_mrr,
       CAST(CASE WHEN opening <> 0 THEN
              CAST(sign(churned + down - up) AS INTEGER) * ((CAST(abs(churned + down - up) * 100 AS HUGEINT) * 20000 + CAST(opening * 100 AS HUGEINT))
              // (2 * CAST(opening * 100 AS HUGEINT))) * 0.01 END AS DECIMAL(20,2)) AS net_mrr_churn_pct
FROM totals ORDER BY 1
