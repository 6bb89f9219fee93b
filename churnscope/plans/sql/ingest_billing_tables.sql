WITH
p AS (SELECT DISTINCT * FROM plans),
p_keys AS (SELECT plan_id, count(*) AS n FROM p WHERE plan_id IS NOT NULL GROUP BY plan_id),
p_ok AS (
  SELECT p.* FROM p LEFT JOIN p_keys USING (plan_id)
  WHERE p.plan_id IS NOT NULL AND p.plan_name IS NOT NULL AND p.billing_cycle IS NOT NULL
    AND p.billing_cycle IN ('monthly', 'annual') AND p_keys.n = 1
),
a AS (SELECT DISTINCT * FROM accounts),
a_keys AS (SELECT account_id, count(*) AS n FROM a WHERE account_id IS NOT NULL GROUP BY account_id),
a_ok AS (
  SELECT a.* FROM a LEFT JOIN a_keys USING (account_id)
  WHERE a.account_id IS NOT NULL AND a.company_name IS NOT NULL AND a_keys.n = 1
),
s AS (SELECT DISTINCT * FROM subscriptions),
s_keys AS (SELECT subscription_id, count(*) AS n FROM s WHERE subscription_id IS NOT NULL GROUP BY subscription_id),
s_ok AS (
  SELECT s.* FROM s LEFT JOIN s_keys USING (subscription_id)
  WHERE s.subscription_id IS NOT NULL AND s.account_id IS NOT NULL AND s.plan_id IS NOT NULL
    AND s.status IS NOT NULL AND s.started_at IS NOT NULL
    AND s.status IN ('active', 'cancelled', 'paused') AND s_keys.n = 1
    AND s.account_id IN (SELECT account_id FROM a_ok) AND s.plan_id IN (SELECT plan_id FROM p_ok)
)
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS rows_read,
       (SELECT count(*) FROM a_ok) AS rows_loaded, (SELECT count(*) FROM a) - (SELECT count(*) FROM a_ok) AS rows_rejected
UNION ALL
SELECT 'plans', (SELECT count(*) FROM plans), (SELECT count(*) FROM p_ok), (SELECT count(*) FROM p) - (SELECT count(*) FROM p_ok)
UNION ALL
SELECT 'subscriptions', (SELECT count(*) FROM subscriptions), (SELECT count(*) FROM s_ok),
       (SELECT count(*) FROM s) - (SELECT count(*) FROM s_ok)
ORDER BY 1
