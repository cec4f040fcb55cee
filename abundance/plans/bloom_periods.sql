-- Runs of successive visits at which a species reaches 50 cells per mL.
-- uses: species_density
WITH rows AS (
  SELECT site, col_date, sp_code, density,
         dense_rank() OVER (PARTITION BY site ORDER BY col_date) AS visit
  FROM species_density WHERE site IS NOT NULL AND col_date IS NOT NULL
), blooming AS (
  SELECT *, visit - row_number() OVER (PARTITION BY site, sp_code ORDER BY col_date) AS run
  FROM rows WHERE sp_code IS NOT NULL AND density >= 50 AND NOT isnan(density) AND density <> 'inf'::DOUBLE
)
SELECT site, sp_code, min(col_date) AS first_date, max(col_date) AS last_date, count(*) AS n_visits,
       max(density) AS peak_density, arg_max(col_date, (density, -epoch(col_date))) AS peak_date
FROM blooming GROUP BY site, sp_code, run
