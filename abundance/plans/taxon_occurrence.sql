-- Presence frequency and mean present density per species.
-- uses: species_density
SELECT sp_code, count(*) FILTER (WHERE sp_counts_sample <> 0) AS n_present,
       count(*) FILTER (WHERE sp_counts_sample <> 0)
         / (SELECT count(*) FROM (SELECT DISTINCT site, col_date FROM species_density) s) AS frequency,
       avg(CASE WHEN sp_counts_sample <> 0 AND NOT isnan(density) THEN density END) AS mean_density
FROM species_density
GROUP BY sp_code
