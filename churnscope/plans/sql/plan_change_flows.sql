WITH {clean_rows},
moves AS (
  SELECT date_trunc('month', o.ended_at) AS month_start, o.plan_name AS from_plan, o.billing_cycle AS from_cycle,
         n.plan_name AS to_plan, n.billing_cycle AS to_cycle, n.price_usd - o.price_usd AS gained
  FROM with_plan o JOIN with_plan n
    ON n.account_id = o.account_id AND n.started_at = o.ended_at AND n.subscription_id <> o.subscription_id
  WHERE o.status = 'cancelled' AND o.is_plan_change_end
    AND o.ended_at >= TIMESTAMP '2025-10-01' AND o.ended_at < TIMESTAMP '2026-10-01'
  QUALIFY row_number() OVER (PARTITION BY o.subscription_id ORDER BY n.subscription_id) = 1
)
SELECT month_start, from_plan, from_cycle, to_plan, to_cycle, count(*) AS changes,
       CAST(sum(gained) AS DECIMAL(20,2)) AS mrr_change
FROM moves GROUP BY ALL
