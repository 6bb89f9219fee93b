WITH {clean_rows},
r AS (
  SELECT account_id, subscription_id, started_at AS s, coalesce(ended_at, TIMESTAMP '2026-09-30 12:00:00') AS e
  FROM clean
),
n AS (
  SELECT count(*) AS k FROM r a JOIN r b
    ON a.account_id = b.account_id AND a.subscription_id < b.subscription_id
   AND greatest(a.s, b.s) < least(a.e, b.e)
)
SELECT 'subscription_overlaps' AS check_name, CAST(k AS BIGINT) AS overlap_pair_count,
       CASE WHEN k > 0 THEN 'WARN' ELSE 'PASS' END AS result
FROM n
