-- Year, month name and year-month label of each distinct collection date.
SELECT col_date, CAST(year(col_date) AS INTEGER) AS year, strftime(col_date, '%b') AS month,
       coalesce(CAST(year(col_date) AS VARCHAR), 'NA') || '-'
         || coalesce(strftime(col_date, '%b'), 'NA') AS ym
FROM (SELECT DISTINCT col_date FROM cell_counts) d
