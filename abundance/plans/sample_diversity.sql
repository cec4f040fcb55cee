-- Richness, Shannon and Simpson diversity per sample.
-- uses: species_density
WITH pos AS (
  SELECT site, col_date,
         CASE WHEN density IS NOT NULL AND NOT isnan(density) AND density > 0
                   AND density <> 'inf'::DOUBLE THEN density END AS v
  FROM species_density
), per AS (
  SELECT site, col_date, count(v) AS n_taxa, sum(v) AS t, sum(v * ln(v)) AS dlnd, sum(v * v) AS d2
  FROM pos GROUP BY site, col_date
)
SELECT site, col_date, n_taxa,
       CASE WHEN n_taxa = 1 THEN 0.0 WHEN t > 0 THEN ln(t) - dlnd / t END AS shannon,
       CASE WHEN n_taxa = 1 THEN 0.0 WHEN t > 0 THEN 1 - d2 / (t * t) END AS simpson
FROM per
