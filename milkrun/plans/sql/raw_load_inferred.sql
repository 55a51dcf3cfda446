-- Each source column's position, type family, rows, and null or empty values.
WITH counted AS (
    SELECT 'dim_cooperado' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::TEXT, '')) FROM dim_cooperado)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'dim_veiculo' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::TEXT, '')) FROM dim_veiculo)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'fact_coleta' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::TEXT, '')) FROM fact_coleta)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'fact_processamento' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(nullif(COLUMNS(*)::TEXT, '')) FROM fact_processamento)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT
    table_name,
    column_name,
    ordinal_position::INTEGER AS ordinal,
    CASE data_type WHEN 'BIGINT' THEN 'integer' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(data_type) END AS kind,
    row_count,
    row_count - filled AS null_count
FROM counted
JOIN information_schema.columns USING (table_name, column_name)
