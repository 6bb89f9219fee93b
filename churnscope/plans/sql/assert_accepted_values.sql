SELECT 'subscriptions' AS table_name, 'status' AS column_name, status AS offending_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM subscriptions WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'paused') GROUP BY status
UNION ALL
SELECT 'plans', 'billing_cycle', billing_cycle, count(*)
FROM plans WHERE billing_cycle IS NOT NULL AND billing_cycle NOT IN ('monthly', 'annual') GROUP BY billing_cycle
