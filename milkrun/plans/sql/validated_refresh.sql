-- Rows per table and outcome at the gate, and the sizes of the marts built behind it.
WITH producers AS (
    SELECT
        *,
        CASE
            WHEN id_cooperado IS NULL OR nome_fazenda IS NULL
                OR municipio IS NULL OR capacidade_litros_dia IS NULL THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY id_cooperado) > 1 THEN 'duplicate_key'
            ELSE 'accepted'
        END AS outcome
    FROM dim_cooperado
),
trucks AS (
    SELECT
        *,
        CASE
            WHEN id_veiculo IS NULL OR placa IS NULL
                OR capacidade_carga_l IS NULL OR custo_fixo_km IS NULL THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY id_veiculo) > 1 THEN 'duplicate_key'
            ELSE 'accepted'
        END AS outcome
    FROM dim_veiculo
),
pickups AS (
    SELECT
        *,
        CASE
            WHEN id_coleta IS NULL OR id_cooperado IS NULL
                OR id_veiculo IS NULL OR data_hora_coleta IS NULL
                OR volume_coletado_l IS NULL OR distancia_percorrida_km IS NULL THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY id_coleta) > 1 THEN 'duplicate_key'
            WHEN id_cooperado NOT IN (SELECT id_cooperado FROM producers WHERE outcome = 'accepted')
                THEN 'unknown_reference'
            WHEN id_veiculo NOT IN (SELECT id_veiculo FROM trucks WHERE outcome = 'accepted')
                THEN 'unknown_reference'
            ELSE 'accepted'
        END AS outcome
    FROM fact_coleta
),
lots AS (
    SELECT
        *,
        CASE
            WHEN id_lote_recebimento IS NULL OR id_veiculo IS NULL
                OR data_recebimento IS NULL OR acidez_ph IS NULL
                OR status_lote IS NULL THEN 'missing_value'
            WHEN count(*) OVER (PARTITION BY id_lote_recebimento) > 1 THEN 'duplicate_key'
            WHEN id_veiculo NOT IN (SELECT id_veiculo FROM trucks WHERE outcome = 'accepted')
                THEN 'unknown_reference'
            ELSE 'accepted'
        END AS outcome
    FROM fact_processamento
),
judged AS (
    SELECT 'dim_cooperado' AS table_name, outcome FROM producers
    UNION ALL SELECT 'dim_veiculo' AS table_name, outcome FROM trucks
    UNION ALL SELECT 'fact_coleta' AS table_name, outcome FROM pickups
    UNION ALL SELECT 'fact_processamento' AS table_name, outcome FROM lots
),
expected AS (
    SELECT
        table_name,
        unnest(['missing_value', 'duplicate_key', 'unknown_reference', 'accepted']) AS outcome
    FROM unnest(['dim_cooperado', 'dim_veiculo', 'fact_coleta', 'fact_processamento']) t(table_name)
),
silver AS (
    SELECT * FROM pickups WHERE outcome = 'accepted'
),
farms AS (
    SELECT DISTINCT nome_fazenda, municipio
    FROM producers SEMI JOIN silver USING (id_cooperado)
),
fleet AS (
    SELECT DISTINCT placa, capacidade_carga_l, custo_fixo_km
    FROM trucks SEMI JOIN silver USING (id_veiculo)
)
SELECT table_name, outcome, sum(n)::BIGINT AS row_count
FROM (
    SELECT table_name, outcome, 1 AS n FROM judged
    UNION ALL
    SELECT table_name, outcome, 0 FROM expected
)
GROUP BY ALL
UNION ALL SELECT 'gold_kpi_fornecedor', 'published', count(*) FROM farms
UNION ALL SELECT 'gold_kpi_logistica', 'published', count(*) FROM fleet
