WITH {clean_rows},
n AS (
  SELECT count(*) AS k FROM clean
  WHERE account_id IN (SELECT account_id FROM accounts
                       WHERE strpos(lower(company_name), 'test') > 0 OR strpos(lower(company_name), 'demo') > 0)
)
SELECT 'internal_leakage' AS check_name, CAST(k AS BIGINT) AS leakage_count,
       CASE WHEN k > 0 THEN 'FAIL' ELSE 'PASS' END AS result
FROM n
