-- Clean rows: subscriptions of customer accounts (names without 'test'/'demo' after
-- lower-casing), exact repeated rows once, timestamps as UTC wall-clock values, and the
-- plan-change flag (the end equals some start of the same account).
clean_acc AS (
  SELECT DISTINCT account_id, company_name, timezone('UTC', created_at) AS created_at,
         parent_account_id, tier, is_internal
  FROM accounts
  WHERE company_name IS NOT NULL
    AND strpos(lower(company_name), 'test') = 0
    AND strpos(lower(company_name), 'demo') = 0
),
raw_subs AS (
  SELECT DISTINCT subscription_id, account_id, plan_id, status,
         timezone('UTC', started_at) AS started_at,
         timezone('UTC', ended_at) AS ended_at,
         timezone('UTC', updated_at) AS updated_at
  FROM {source}
),
clean AS (
  SELECT s.*,
         (s.ended_at IS NOT NULL AND EXISTS (
            SELECT 1 FROM raw_subs x WHERE x.account_id = s.account_id AND x.started_at = s.ended_at
         )) AS is_plan_change_end
  FROM raw_subs s
  WHERE s.account_id IN (SELECT account_id FROM clean_acc)
),
with_plan AS (
  SELECT c.*, p.plan_name, p.billing_cycle, p.price_usd
  FROM clean c JOIN plans p ON p.plan_id = c.plan_id
)
