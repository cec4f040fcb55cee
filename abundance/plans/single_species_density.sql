-- Row-by-row density of single-species counts.
WITH grp AS (
  SELECT CASE WHEN code = round(code) THEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) ELSE CAST(code AS VARCHAR) END AS sp_code, species_description, "group" FROM taxa_groups
), typed AS (
  SELECT site, col_date, al_notes, CASE WHEN al = round(al) THEN TRY_CAST(al AS BIGINT) END AS al, CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
         CASE WHEN sp_code = round(sp_code) THEN CAST(TRY_CAST(sp_code AS BIGINT) AS VARCHAR) ELSE CAST(sp_code AS VARCHAR) END AS sp_code, CASE WHEN total = round(total) THEN TRY_CAST(total AS BIGINT) END AS total_n
  FROM cell_counts
), div_rows AS (
  SELECT t.* FROM typed t LEFT JOIN grp g ON t.sp_code = g.sp_code WHERE t.al_notes <> 1
), single_rows AS (
  SELECT t.* FROM typed t LEFT JOIN grp g ON t.sp_code = g.sp_code WHERE t.al_notes = 1
), per_al AS (
  SELECT site, col_date, sp_code, al,
         CASE WHEN count(vol_ml) = count(*) THEN sum(vol_ml) END AS vol_sum,
         CAST(CASE WHEN count(total_n) = count(*) THEN sum(total_n) END AS BIGINT) AS total_sum
  FROM div_rows GROUP BY ALL
), vols AS (
  SELECT site, col_date, sum(v) AS total_volume
  FROM (SELECT DISTINCT site, col_date, al, coalesce(vol_sum, 0) AS v FROM per_al) d
  GROUP BY ALL
), tallies AS (
  SELECT site, col_date, sp_code, sum(coalesce(total_sum, 0)) AS n FROM per_al GROUP BY ALL
), diversity AS (
  SELECT v.site, v.col_date, v.total_volume, t.sp_code,
         CAST(coalesce(x.n, 0) AS BIGINT) AS total_count
  FROM vols v CROSS JOIN (SELECT DISTINCT sp_code FROM per_al) t
  LEFT JOIN tallies x ON v.site IS NOT DISTINCT FROM x.site
       AND v.col_date IS NOT DISTINCT FROM x.col_date AND t.sp_code IS NOT DISTINCT FROM x.sp_code
), diversity_density AS (
  SELECT site, col_date, total_volume, sp_code, total_count,
         CASE WHEN total_count IS NULL OR total_volume IS NULL THEN NULL WHEN total_volume <> 0 THEN total_count / total_volume WHEN isnan(CAST(total_count AS DOUBLE)) OR total_count = 0 THEN 'nan'::DOUBLE WHEN total_count > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS density
  FROM diversity
), single_density AS (
  SELECT site, col_date, vol_ml AS total_volume, sp_code, total_n AS total_count,
         CASE WHEN total_n IS NULL OR vol_ml IS NULL THEN NULL WHEN vol_ml <> 0 THEN total_n / vol_ml WHEN isnan(CAST(total_n AS DOUBLE)) OR total_n = 0 THEN 'nan'::DOUBLE WHEN total_n > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END AS density
  FROM single_rows
), full_density AS (
  SELECT d.site, d.col_date, d.sp_code, d.density, g.species_description, g."group"
  FROM (SELECT site, col_date, sp_code, density FROM diversity_density
        UNION ALL SELECT site, col_date, sp_code, density FROM single_density) d
  JOIN grp g ON d.sp_code = g.sp_code
  WHERE d.site IS NOT NULL
)
SELECT * FROM single_density
