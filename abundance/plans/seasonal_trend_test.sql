-- Seasonal Kendall test of each species at each station.
-- uses: species_density
WITH rows AS (
  SELECT site, sp_code, col_date, density, year(col_date) AS y, month(col_date) AS m
  FROM species_density WHERE site IS NOT NULL AND col_date IS NOT NULL AND sp_code IS NOT NULL
), months AS (
  SELECT site, y, m, count(DISTINCT col_date) AS n_dates FROM rows GROUP BY ALL
), sums AS (
  SELECT site, sp_code, y, m, sum(density) AS s,
         bool_and(density IS NOT NULL AND NOT isnan(density) AND abs(density) <> 'inf'::DOUBLE) AS known
  FROM rows GROUP BY ALL
), vals AS (
  SELECT k.site, k.sp_code, n.y, n.m, coalesce(s.s, 0) / n.n_dates AS v
  FROM (SELECT DISTINCT site, sp_code FROM rows) k JOIN months n ON n.site = k.site
  LEFT JOIN sums s ON s.site = k.site AND s.sp_code = k.sp_code AND s.y = n.y AND s.m = n.m
  WHERE coalesce(s.known, true)
), pairs AS (
  SELECT a.site, a.sp_code, (b.v - a.v) / (b.y - a.y) AS slope,
         CASE WHEN abs(b.v - a.v) <= 1e-9 * greatest(abs(a.v), abs(b.v)) THEN 0 ELSE sign(b.v - a.v) END AS s
  FROM vals a JOIN vals b ON a.site = b.site AND a.sp_code = b.sp_code AND a.m = b.m AND a.y < b.y
), scores AS (
  SELECT site, sp_code, count(*) AS n_pairs, CAST(sum(s) AS BIGINT) AS score, median(slope) AS slope FROM pairs GROUP BY ALL
), ties AS (
  SELECT site, sp_code, m, count(*) AS t FROM vals
  GROUP BY site, sp_code, m, CASE WHEN v = 0 THEN '0' ELSE format('{:.8e}', v) END
), seasons AS (
  SELECT site, sp_code, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM ties GROUP BY site, sp_code, m
), variances AS (
  SELECT site, sp_code, sum(n * (n - 1) * (2 * n + 5) - tied) / 18 AS v FROM seasons GROUP BY ALL
)
SELECT k.site, k.sp_code, coalesce(n_pairs, 0) AS n_pairs, coalesce(score, 0) AS score, slope,
       CASE WHEN v > 0 THEN (score - sign(score)) / sqrt(v) END AS z
FROM (SELECT DISTINCT site, sp_code FROM rows) k
LEFT JOIN scores s ON s.site = k.site AND s.sp_code = k.sp_code
LEFT JOIN variances x ON x.site = k.site AND x.sp_code = k.sp_code
