WITH {clean_rows},
months AS (
  SELECT m AS month_start, m + INTERVAL 1 MONTH AS next_month
  FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) AS t(m)
),
seats AS (SELECT account_id, started_at, ended_at FROM clean WHERE status <> 'paused'),
-- The number of seats only rises right after a start, so these instants and the month's first one hold the peak.
instants AS (
  SELECT DISTINCT month_start, next_month, account_id, month_start AS instant FROM months, seats
  UNION
  SELECT month_start, next_month, account_id, next_month FROM months, seats
  UNION
  SELECT month_start, next_month, account_id, started_at + INTERVAL 1 MICROSECOND
  FROM months JOIN seats ON started_at >= month_start AND started_at < next_month
),
held AS (
  SELECT month_start, next_month, i.account_id, instant, count(s.started_at) AS n
  FROM instants i LEFT JOIN seats s ON s.account_id = i.account_id AND s.started_at < instant AND (s.ended_at IS NULL OR s.ended_at >= instant)
  GROUP BY ALL
),
figures AS (
  SELECT month_start, account_id, max(n) FILTER (instant = month_start) AS opening, max(n) AS peak, max(n) FILTER (instant = next_month) AS closing
  FROM held GROUP BY ALL
)
SELECT month_start, account_id, opening AS opening_seats, peak AS peak_seats, closing AS closing_seats,
       CASE WHEN closing > 0 AND opening > closing THEN opening - closing ELSE 0 END AS contracted_seats
FROM figures WHERE peak > 0
