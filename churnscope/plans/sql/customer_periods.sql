WITH {clean_rows},
spans AS (
  SELECT account_id, started_at, ended_at, coalesce(ended_at, TIMESTAMP '9999-12-31') AS until
  FROM clean WHERE ended_at IS NULL OR ended_at > started_at
),
marked AS (
  SELECT *, max(until) OVER (PARTITION BY account_id ORDER BY started_at, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM spans
),
numbered AS (
  SELECT *, count(*) FILTER (latest IS NULL OR started_at > latest) OVER (PARTITION BY account_id ORDER BY started_at, until ROWS UNBOUNDED PRECEDING) AS period_no
  FROM marked
)
SELECT account_id, period_no, min(started_at) AS started_at,
       CASE WHEN count(*) = count(ended_at) THEN max(ended_at) END AS ended_at, count(*) AS subscriptions
FROM numbered GROUP BY ALL
