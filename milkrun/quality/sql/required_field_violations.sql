-- The raw rows that lack a required value.
WITH checked AS (
    SELECT
        'dim_cooperado' AS table_name,
        id_cooperado::TEXT AS row_key,
        concat_ws(
            ',',
            if(id_cooperado IS NULL, 'id_cooperado', NULL),
            if(nome_fazenda IS NULL, 'nome_fazenda', NULL),
            if(municipio IS NULL, 'municipio', NULL),
            if(capacidade_litros_dia IS NULL, 'capacidade_litros_dia', NULL)
        ) AS missing_columns
    FROM dim_cooperado
    UNION ALL
    SELECT
        'dim_veiculo' AS table_name,
        id_veiculo::TEXT AS row_key,
        concat_ws(
            ',',
            if(id_veiculo IS NULL, 'id_veiculo', NULL),
            if(placa IS NULL, 'placa', NULL),
            if(capacidade_carga_l IS NULL, 'capacidade_carga_l', NULL),
            if(custo_fixo_km IS NULL, 'custo_fixo_km', NULL)
        ) AS missing_columns
    FROM dim_veiculo
    UNION ALL
    SELECT
        'fact_coleta' AS table_name,
        id_coleta::TEXT AS row_key,
        concat_ws(
            ',',
            if(id_coleta IS NULL, 'id_coleta', NULL),
            if(id_cooperado IS NULL, 'id_cooperado', NULL),
            if(id_veiculo IS NULL, 'id_veiculo', NULL),
            if(data_hora_coleta IS NULL, 'data_hora_coleta', NULL),
            if(volume_coletado_l IS NULL, 'volume_coletado_l', NULL),
            if(distancia_percorrida_km IS NULL, 'distancia_percorrida_km', NULL)
        ) AS missing_columns
    FROM fact_coleta
    UNION ALL
    SELECT
        'fact_processamento' AS table_name,
        id_lote_recebimento::TEXT AS row_key,
        concat_ws(
            ',',
            if(id_lote_recebimento IS NULL, 'id_lote_recebimento', NULL),
            if(id_veiculo IS NULL, 'id_veiculo', NULL),
            if(data_recebimento IS NULL, 'data_recebimento', NULL),
            if(acidez_ph IS NULL, 'acidez_ph', NULL),
            if(status_lote IS NULL, 'status_lote', NULL)
        ) AS missing_columns
    FROM fact_processamento
)
SELECT * FROM checked WHERE missing_columns != ''
