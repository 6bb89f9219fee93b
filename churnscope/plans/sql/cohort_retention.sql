WITH {clean_rows},
seats AS (SELECT * FROM clean WHERE status <> 'paused'),
cohorts AS (SELECT account_id, date_trunc('month', min(started_at)) AS cohort_month FROM seats GROUP BY 1),
curve AS (
  SELECT c.account_id, c.cohort_month, k.month_number, c.cohort_month + to_months(CAST(k.month_number AS INTEGER)) AS later
  FROM cohorts c, range(1, 1200) AS k(month_number)
  WHERE c.cohort_month + to_months(CAST(k.month_number AS INTEGER)) <= TIMESTAMP '2026-09-30 12:00:00'
),
counted AS (
  SELECT cohort_month, month_number, count(*) AS cohort_size,
         count(*) FILTER (EXISTS (SELECT 1 FROM seats s WHERE s.account_id = curve.account_id
                                  AND s.started_at < later AND (s.ended_at IS NULL OR s.ended_at >= later))) AS retained
  FROM curve GROUP BY 1, 2
)
SELECT cohort_month, month_number, cohort_size, retained,
       CAST((retained * 20000 + cohort_size) // (2 * cohort_size) * 0.01 AS DECIMAL(20,2)) AS retention_pct
FROM counted ORDER BY 1, 2
