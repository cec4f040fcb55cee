-- Stations sampled on more than one date in a month.
SELECT site, ym, count(*) AS n_dates, list_sort(list(col_date)) AS dates
FROM (
  SELECT DISTINCT site, col_date,
         CAST(year(col_date) AS VARCHAR) || '-' || strftime(col_date, '%b') AS ym
  FROM cell_counts WHERE site IS NOT NULL AND col_date IS NOT NULL
) d
GROUP BY site, ym
HAVING count(*) > 1
