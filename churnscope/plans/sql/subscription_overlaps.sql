WITH {clean_rows},
r AS (
  SELECT account_id, subscription_id, status, started_at AS s,
         coalesce(ended_at, TIMESTAMP '2026-09-30 12:00:00') AS e
  FROM clean
)
SELECT a.account_id, a.subscription_id AS subscription_id_1, b.subscription_id AS subscription_id_2,
       a.status AS status_1, b.status AS status_2,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1000000.0 AS overlap_seconds
FROM r a JOIN r b
  ON a.account_id = b.account_id AND a.subscription_id < b.subscription_id
 AND greatest(a.s, b.s) < least(a.e, b.e)
