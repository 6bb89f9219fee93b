WITH judged AS (
  SELECT DISTINCT *,
         coalesce(op = 'delete' OR (op IN ('insert', 'update')
           AND plan_id IN (SELECT plan_id FROM plans) AND account_id IN (SELECT account_id FROM accounts)
           AND status IN ('active', 'cancelled', 'paused')), FALSE) AS loads
  FROM subscription_changes
),
stored AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS rows_read FROM subscription_changes GROUP BY ALL
),
kept AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) FILTER (NOT loads) AS rows_rejected,
         count(*) FILTER (loads) AS rows_loaded, count(*) FILTER (loads AND received_at > changed_at + INTERVAL 1 HOUR) AS late_rows
  FROM judged GROUP BY ALL
)
SELECT received_date, rows_read, rows_read - rows_rejected - rows_loaded AS rows_repeated, rows_rejected, rows_loaded, late_rows
FROM stored JOIN kept USING (received_date)
