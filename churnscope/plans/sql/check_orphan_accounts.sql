WITH {clean_rows},
n AS (
  SELECT count(DISTINCT account_id) AS k FROM clean_acc
  WHERE account_id NOT IN (SELECT account_id FROM subscriptions WHERE account_id IS NOT NULL)
)
SELECT 'orphan_accounts' AS check_name, CAST(k AS BIGINT) AS orphan_count,
       CASE WHEN k > 0 THEN 'INFO' ELSE 'PASS' END AS result
FROM n
