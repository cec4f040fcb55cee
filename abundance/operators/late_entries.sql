-- Rows entered more than a year after collection, per station and year.
SELECT site, CAST(year(col_date) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE datediff('day', col_date, ent_date) > 365) AS n_late,
       CAST(max(datediff('day', col_date, ent_date)) AS INTEGER) AS max_lag_days
FROM cell_counts
WHERE col_date IS NOT NULL AND ent_date IS NOT NULL
GROUP BY site, year(col_date)
