WITH {clean_rows}
SELECT subscription_id, account_id, plan_id, ended_at, date_trunc('month', ended_at) AS churn_month
FROM clean
WHERE status = 'cancelled' AND ended_at IS NOT NULL AND NOT is_plan_change_end
