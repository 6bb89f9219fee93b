WITH {clean_rows},
lost AS (
  SELECT account_id, max(ended_at) AS last_churned_at FROM clean c
  WHERE status = 'cancelled' AND NOT is_plan_change_end AND ended_at <= TIMESTAMP '2026-09-30 12:00:00'
    AND NOT EXISTS (
      SELECT 1 FROM clean o WHERE o.account_id = c.account_id AND o.started_at <= TIMESTAMP '2026-09-30 12:00:00'
        AND (o.ended_at IS NULL OR o.ended_at > TIMESTAMP '2026-09-30 12:00:00'))
  GROUP BY account_id
),
named AS (
  SELECT DISTINCT account_id, trim(regexp_replace(lower(company_name), '[\x09-\x0D\x20]+', ' ', 'g'), ' ') AS name FROM clean_acc
),
firsts AS (
  SELECT account_id, name, min(started_at) AS first_start FROM clean JOIN named USING (account_id) WHERE name <> '' GROUP BY ALL
)
SELECT l.account_id, l.last_churned_at, f.account_id AS new_account_id, f.first_start AS returned_at
FROM lost l JOIN named n ON n.account_id = l.account_id
JOIN firsts f ON f.name = n.name AND f.account_id <> l.account_id AND f.first_start > l.last_churned_at AND f.first_start <= TIMESTAMP '2026-09-30 12:00:00'
QUALIFY row_number() OVER (PARTITION BY l.account_id ORDER BY f.first_start, f.account_id) = 1
