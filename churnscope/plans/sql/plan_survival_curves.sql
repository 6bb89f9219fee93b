WITH {clean_rows},
followed AS (
  SELECT plan_name, billing_cycle,
         (epoch_us(least(coalesce(ended_at, TIMESTAMP '2026-09-30 12:00:00'), TIMESTAMP '2026-09-30 12:00:00')) - epoch_us(started_at)) // 86400000000 AS day,
         status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end AND ended_at <= TIMESTAMP '2026-09-30 12:00:00' AS churned
  FROM with_plan
  WHERE started_at < TIMESTAMP '2026-09-30 12:00:00' AND (ended_at IS NULL OR ended_at >= started_at)
),
days AS (SELECT plan_name, billing_cycle, day, count(*) FILTER (churned) AS churned FROM followed GROUP BY ALL HAVING count(*) FILTER (churned) > 0),
risks AS (
  SELECT d.*, (SELECT count(*) FROM followed f WHERE f.plan_name IS NOT DISTINCT FROM d.plan_name AND f.billing_cycle IS NOT DISTINCT FROM d.billing_cycle AND f.day >= d.day) AS at_risk
  FROM days d
)
SELECT plan_name, billing_cycle, day, at_risk, churned,
       (SELECT product(1 - e.churned / e.at_risk) FROM risks e WHERE e.plan_name = r.plan_name AND e.billing_cycle = r.billing_cycle AND e.day <= r.day) AS survival
FROM risks r
