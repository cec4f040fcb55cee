-- One profile row per column of the count sheet.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, n_rows, n_null, n_distinct, min_value, max_value
FROM (
SELECT 1 AS position, 'site' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(site) AS n_null, count(DISTINCT site) AS n_distinct, min(site) AS min_value, max(site) AS max_value FROM cell_counts
UNION ALL
SELECT 2 AS position, 'col_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) - count(col_date) AS n_null, count(DISTINCT col_date) AS n_distinct, CAST(min(col_date) AS VARCHAR) AS min_value, CAST(max(col_date) AS VARCHAR) AS max_value FROM cell_counts
UNION ALL
SELECT 3 AS position, 'al' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(al) AS n_null, count(DISTINCT al) AS n_distinct, CASE WHEN min(al) = round(min(al)) THEN CAST(TRY_CAST(min(al) AS BIGINT) AS VARCHAR) ELSE CAST(min(al) AS VARCHAR) END AS min_value, CASE WHEN max(al) = round(max(al)) THEN CAST(TRY_CAST(max(al) AS BIGINT) AS VARCHAR) ELSE CAST(max(al) AS VARCHAR) END AS max_value FROM cell_counts
UNION ALL
SELECT 4 AS position, 'vol' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(vol) AS n_null, count(DISTINCT vol) AS n_distinct, min(vol) AS min_value, max(vol) AS max_value FROM cell_counts
UNION ALL
SELECT 5 AS position, 'tot_mag' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(tot_mag) AS n_null, count(DISTINCT tot_mag) AS n_distinct, min(tot_mag) AS min_value, max(tot_mag) AS max_value FROM cell_counts
UNION ALL
SELECT 6 AS position, 'sp_code' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(sp_code) AS n_null, count(DISTINCT sp_code) AS n_distinct, CASE WHEN min(sp_code) = round(min(sp_code)) THEN CAST(TRY_CAST(min(sp_code) AS BIGINT) AS VARCHAR) ELSE CAST(min(sp_code) AS VARCHAR) END AS min_value, CASE WHEN max(sp_code) = round(max(sp_code)) THEN CAST(TRY_CAST(max(sp_code) AS BIGINT) AS VARCHAR) ELSE CAST(max(sp_code) AS VARCHAR) END AS max_value FROM cell_counts
UNION ALL
SELECT 7 AS position, 'total' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(total) AS n_null, count(DISTINCT total) AS n_distinct, CASE WHEN min(total) = round(min(total)) THEN CAST(TRY_CAST(min(total) AS BIGINT) AS VARCHAR) ELSE CAST(min(total) AS VARCHAR) END AS min_value, CASE WHEN max(total) = round(max(total)) THEN CAST(TRY_CAST(max(total) AS BIGINT) AS VARCHAR) ELSE CAST(max(total) AS VARCHAR) END AS max_value FROM cell_counts
UNION ALL
SELECT 8 AS position, 'al_notes' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(al_notes) AS n_null, count(DISTINCT al_notes) AS n_distinct, CASE WHEN min(al_notes) = round(min(al_notes)) THEN CAST(TRY_CAST(min(al_notes) AS BIGINT) AS VARCHAR) ELSE CAST(min(al_notes) AS VARCHAR) END AS min_value, CASE WHEN max(al_notes) = round(max(al_notes)) THEN CAST(TRY_CAST(max(al_notes) AS BIGINT) AS VARCHAR) ELSE CAST(max(al_notes) AS VARCHAR) END AS max_value FROM cell_counts
UNION ALL
SELECT 9 AS position, 'qaqc' AS column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(qaqc) AS n_null, count(DISTINCT qaqc) AS n_distinct, CASE WHEN min(qaqc) = round(min(qaqc)) THEN CAST(TRY_CAST(min(qaqc) AS BIGINT) AS VARCHAR) ELSE CAST(min(qaqc) AS VARCHAR) END AS min_value, CASE WHEN max(qaqc) = round(max(qaqc)) THEN CAST(TRY_CAST(max(qaqc) AS BIGINT) AS VARCHAR) ELSE CAST(max(qaqc) AS VARCHAR) END AS max_value FROM cell_counts
UNION ALL
SELECT 10 AS position, 'id_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) - count(id_date) AS n_null, count(DISTINCT id_date) AS n_distinct, CAST(min(id_date) AS VARCHAR) AS min_value, CAST(max(id_date) AS VARCHAR) AS max_value FROM cell_counts
UNION ALL
SELECT 11 AS position, 'set_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) - count(set_date) AS n_null, count(DISTINCT set_date) AS n_distinct, CAST(min(set_date) AS VARCHAR) AS min_value, CAST(max(set_date) AS VARCHAR) AS max_value FROM cell_counts
UNION ALL
SELECT 12 AS position, 'col_met' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(col_met) AS n_null, count(DISTINCT col_met) AS n_distinct, min(col_met) AS min_value, max(col_met) AS max_value FROM cell_counts
UNION ALL
SELECT 13 AS position, 'id_name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(id_name) AS n_null, count(DISTINCT id_name) AS n_distinct, min(id_name) AS min_value, max(id_name) AS max_value FROM cell_counts
UNION ALL
SELECT 14 AS position, 'comment' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(comment) AS n_null, count(DISTINCT comment) AS n_distinct, min(comment) AS min_value, max(comment) AS max_value FROM cell_counts
UNION ALL
SELECT 15 AS position, 'ent_name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(ent_name) AS n_null, count(DISTINCT ent_name) AS n_distinct, min(ent_name) AS min_value, max(ent_name) AS max_value FROM cell_counts
UNION ALL
SELECT 16 AS position, 'ent_notes' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(ent_notes) AS n_null, count(DISTINCT ent_notes) AS n_distinct, min(ent_notes) AS min_value, max(ent_notes) AS max_value FROM cell_counts
UNION ALL
SELECT 17 AS position, 'ent_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) - count(ent_date) AS n_null, count(DISTINCT ent_date) AS n_distinct, CAST(min(ent_date) AS VARCHAR) AS min_value, CAST(max(ent_date) AS VARCHAR) AS max_value FROM cell_counts
UNION ALL
SELECT 18 AS position, 'checked_by' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(checked_by) AS n_null, count(DISTINCT checked_by) AS n_distinct, min(checked_by) AS min_value, max(checked_by) AS max_value FROM cell_counts
UNION ALL
SELECT 19 AS position, 'checked_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) - count(checked_date) AS n_null, count(DISTINCT checked_date) AS n_distinct, CAST(min(checked_date) AS VARCHAR) AS min_value, CAST(max(checked_date) AS VARCHAR) AS max_value FROM cell_counts
UNION ALL
SELECT 20 AS position, 'check_comment' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count(check_comment) AS n_null, count(DISTINCT check_comment) AS n_distinct, min(check_comment) AS min_value, max(check_comment) AS max_value FROM cell_counts
) p
