WITH {clean_rows}
SELECT * FROM clean
