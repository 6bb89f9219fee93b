WITH {clean_rows}
SELECT * FROM with_plan
