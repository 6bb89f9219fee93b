WITH {clean_rows}
SELECT account_id, company_name, created_at, parent_account_id, tier, is_internal FROM clean_acc
