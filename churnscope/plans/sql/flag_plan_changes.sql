WITH {clean_rows}
SELECT s.*,
       (s.ended_at IS NOT NULL AND EXISTS (
          SELECT 1 FROM raw_subs x WHERE x.account_id = s.account_id AND x.started_at = s.ended_at
       )) AS is_plan_change_end
FROM raw_subs s
