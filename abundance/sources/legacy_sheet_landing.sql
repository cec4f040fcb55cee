-- The all-text legacy sheet typed into the count layout.
WITH n AS (
  SELECT site, trim(col_date) AS cd, trim(id_date) AS idd,
         CASE WHEN regexp_full_match(trim(al), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(al) AS DOUBLE) END AS al,
         CASE WHEN regexp_full_match(trim(vol), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(vol) AS DOUBLE) END AS vol,
         lower(trim(tot_mag)) AS tot_mag,
         CASE WHEN regexp_full_match(trim(sp_code), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(sp_code) AS DOUBLE) END AS sp,
         CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(total) AS DOUBLE) END AS total,
         CASE WHEN regexp_full_match(trim(al_notes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(al_notes) AS DOUBLE) END AS al_notes,
         CASE WHEN regexp_full_match(trim(qaqc), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trim(qaqc) AS DOUBLE) END AS qaqc,
         comment
  FROM legacy_sheet
)
SELECT site,
       CASE WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(cd, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(cd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(cd, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(cd, '[0-9]{1,6}') THEN CAST(DATE '1899-12-30' + CAST(cd AS INTEGER) AS DATE)
       END AS col_date,
       CASE WHEN al = round(al) THEN TRY_CAST(al AS BIGINT) END AS al,
       vol, tot_mag,
       CASE WHEN sp = round(sp) THEN CAST(TRY_CAST(sp AS BIGINT) AS VARCHAR)
            ELSE CAST(sp AS VARCHAR) END AS sp_code,
       CASE WHEN total = round(total) THEN TRY_CAST(total AS BIGINT) END AS total,
       CASE WHEN al_notes = round(al_notes) THEN TRY_CAST(al_notes AS BIGINT) END AS al_notes,
       CASE WHEN qaqc = round(qaqc) THEN TRY_CAST(qaqc AS BIGINT) END AS qaqc,
       CASE WHEN regexp_full_match(idd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(idd, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(idd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(idd, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(idd, '[0-9]{1,6}') THEN CAST(DATE '1899-12-30' + CAST(idd AS INTEGER) AS DATE)
       END AS id_date,
       comment
FROM n
