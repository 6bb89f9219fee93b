WITH {clean_rows}
SELECT DISTINCT account_id, company_name FROM accounts
WHERE (strpos(lower(company_name), 'test') > 0 OR strpos(lower(company_name), 'demo') > 0)
  AND account_id IN (SELECT account_id FROM clean_acc)
ORDER BY 1
