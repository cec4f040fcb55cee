-- Bray-Curtis dissimilarity of every two samples of a station.
-- uses: species_density
WITH present AS (
  SELECT site, col_date, sp_code, density FROM species_density
  WHERE site IS NOT NULL AND col_date IS NOT NULL AND sp_code IS NOT NULL AND density > 0
    AND NOT isnan(density) AND density <> 'inf'::DOUBLE
), samples AS (
  SELECT site, col_date, sum(density) AS total FROM present GROUP BY ALL
), shared AS (
  SELECT a.site, a.col_date AS date_a, b.col_date AS date_b, count(*) AS n,
         sum(abs(a.density - b.density) - a.density - b.density) AS less
  FROM present a JOIN present b ON a.site = b.site AND a.sp_code = b.sp_code AND a.col_date < b.col_date
  GROUP BY ALL
)
SELECT a.site, a.col_date AS date_a, b.col_date AS date_b,
       (a.total + b.total + coalesce(s.less, 0)) / (a.total + b.total) AS dissimilarity,
       coalesce(s.n, 0) AS n_shared, CAST(b.col_date - a.col_date AS INTEGER) AS days_apart
FROM samples a JOIN samples b ON a.site = b.site AND a.col_date < b.col_date
LEFT JOIN shared s ON s.site = a.site AND s.date_a = a.col_date AND s.date_b = b.col_date
