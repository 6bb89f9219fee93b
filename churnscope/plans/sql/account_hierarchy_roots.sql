WITH RECURSIVE
nodes AS (SELECT DISTINCT account_id, parent_account_id FROM accounts WHERE account_id IS NOT NULL),
links AS (
  SELECT account_id AS cur, parent_account_id AS nxt FROM nodes
  WHERE parent_account_id IN (SELECT account_id FROM nodes)
),
-- Follow parent links, never entering an account already on the path.
walk AS (
  SELECT account_id, account_id AS cur, 0 AS depth, [account_id] AS path FROM nodes
  UNION ALL
  SELECT w.account_id, l.nxt, w.depth + 1, list_append(w.path, l.nxt)
  FROM walk w JOIN links l ON l.cur = w.cur
  WHERE NOT list_contains(w.path, l.nxt)
),
last AS (
  SELECT account_id, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path
  FROM walk GROUP BY account_id
)
SELECT last.account_id, last.cur AS root_account_id, CAST(last.depth AS BIGINT) AS depth,
       coalesce(list_contains(last.path, l.nxt), false) AS in_cycle
FROM last LEFT JOIN links l ON l.cur = last.cur
