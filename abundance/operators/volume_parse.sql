-- Each distinct raw volume text, its parsed value and row count.
SELECT vol, vol_ml, vol_ml IS NOT NULL AS parsed, n_rows
FROM (
  SELECT vol,
         CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol_ml,
         count(*) AS n_rows
  FROM cell_counts GROUP BY vol
) t
