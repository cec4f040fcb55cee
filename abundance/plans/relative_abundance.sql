-- Share of each species in its sample's total species-protocol density.
-- uses: species_density
WITH tot AS (
  SELECT *, CASE WHEN count(density) OVER w = count(*) OVER w THEN sum(density) OVER w END AS total
  FROM species_density
  WINDOW w AS (PARTITION BY site, col_date)
)
SELECT site, col_date, sp_code, density,
       CASE WHEN total IS NULL OR density IS NULL OR total = 0 THEN NULL ELSE density / total END AS share
FROM tot
