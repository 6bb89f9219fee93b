WITH {clean_rows}
SELECT (SELECT count(*) FROM plans) AS plans_rows,
       (SELECT count(*) FROM accounts) AS accounts_rows,
       (SELECT count(*) FROM subscriptions) AS subscriptions_rows,
       (SELECT count(*) FROM clean WHERE status = 'cancelled' AND NOT is_plan_change_end) AS true_churn_rows,
       (SELECT count(*) FROM clean WHERE status = 'cancelled' AND is_plan_change_end) AS plan_change_rows
