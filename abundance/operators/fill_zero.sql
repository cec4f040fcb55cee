-- Counts with volume read as a number and missing numbers set to zero.
SELECT site, col_date,
       CASE WHEN al IS NULL OR isnan(al) THEN 0 ELSE al END AS al,
       coalesce(CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                     THEN TRY_CAST(trim(vol) AS DOUBLE) END, 0) AS vol,
       tot_mag,
       CASE WHEN sp_code IS NULL OR isnan(sp_code) THEN 0 ELSE sp_code END AS sp_code,
       CASE WHEN total IS NULL OR isnan(total) THEN 0 ELSE total END AS total,
       CASE WHEN al_notes IS NULL OR isnan(al_notes) THEN 0 ELSE al_notes END AS al_notes,
       CASE WHEN qaqc IS NULL OR isnan(qaqc) THEN 0 ELSE qaqc END AS qaqc
FROM cell_counts
