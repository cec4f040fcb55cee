-- Log total density of each sample against its station's mean in that calendar month.
-- uses: species_density
WITH totals AS (
  SELECT site, col_date, CASE WHEN count(density) = count(*) THEN sum(density) END AS total
  FROM species_density WHERE site IS NOT NULL AND col_date IS NOT NULL GROUP BY ALL
), logs AS (
  SELECT site, col_date, ln(total) AS log_total FROM totals
  WHERE total > 0 AND NOT isnan(total) AND total <> 'inf'::DOUBLE
)
SELECT site, col_date, log_total, avg(log_total) OVER w AS usual, count(*) OVER w AS n_samples,
       log_total - avg(log_total) OVER w AS anomaly
FROM logs WINDOW w AS (PARTITION BY site, month(col_date))
