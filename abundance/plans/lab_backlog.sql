-- Samples collected, identified and waiting in each month.
WITH samples AS (
  SELECT col_date, greatest(max(id_date), col_date) AS done, max(id_date) IS NULL AS never
  FROM cell_counts WHERE site IS NOT NULL AND col_date IS NOT NULL GROUP BY site, col_date
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(col_date)),
         date_trunc('month', max(CASE WHEN never THEN col_date ELSE done END)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM samples
)
SELECT month,
       count(*) FILTER (WHERE date_trunc('month', col_date) = month) AS collected,
       count(*) FILTER (WHERE NOT never AND date_trunc('month', done) = month) AS identified,
       count(*) FILTER (WHERE never OR done > last_day(month)) AS waiting,
       CAST(last_day(month) - min(col_date) FILTER (WHERE never OR done > last_day(month)) AS INTEGER) AS longest_wait
FROM months JOIN samples ON col_date <= last_day(month)
GROUP BY month
