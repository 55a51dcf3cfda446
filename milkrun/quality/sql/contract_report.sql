-- Rows checked and failed per rule. Each flag is named `column:rule`.
WITH producers AS (
    SELECT
        id_cooperado IS NULL AS "id_cooperado:not_null",
        nome_fazenda IS NULL AS "nome_fazenda:not_null",
        municipio IS NULL AS "municipio:not_null",
        capacidade_litros_dia IS NULL AS "capacidade_litros_dia:not_null",
        count(id_cooperado) OVER same_key > 1 AS "id_cooperado:unique",
        municipio IS NOT NULL AND NOT EXISTS (
            FROM ref_municipio d WHERE d.municipio = t.municipio
        ) AS "municipio:foreign_key",
        NOT (
            capacidade_litros_dia > 0 AND capacidade_litros_dia < 15000
        ) AS "capacidade_litros_dia:range"
    FROM dim_cooperado t
    WINDOW same_key AS (PARTITION BY id_cooperado)
),
trucks AS (
    SELECT
        id_veiculo IS NULL AS "id_veiculo:not_null",
        placa IS NULL AS "placa:not_null",
        capacidade_carga_l IS NULL AS "capacidade_carga_l:not_null",
        custo_fixo_km IS NULL AS "custo_fixo_km:not_null",
        count(id_veiculo) OVER same_key > 1 AS "id_veiculo:unique",
        custo_fixo_km <= 0 AS "custo_fixo_km:range",
        capacidade_carga_l NOT IN (5000, 10000, 15000) AS "capacidade_carga_l:allowed",
        placa NOT SIMILAR TO '[A-Z]{3}[0-9][A-Z][0-9]{2}' AS "placa:format"
    FROM dim_veiculo t
    WINDOW same_key AS (PARTITION BY id_veiculo)
),
pickups AS (
    SELECT
        id_coleta IS NULL AS "id_coleta:not_null",
        id_cooperado IS NULL AS "id_cooperado:not_null",
        id_veiculo IS NULL AS "id_veiculo:not_null",
        data_hora_coleta IS NULL AS "data_hora_coleta:not_null",
        volume_coletado_l IS NULL AS "volume_coletado_l:not_null",
        distancia_percorrida_km IS NULL AS "distancia_percorrida_km:not_null",
        count(id_coleta) OVER same_key > 1 AS "id_coleta:unique",
        id_cooperado IS NOT NULL AND NOT EXISTS (
            FROM dim_cooperado d WHERE d.id_cooperado = t.id_cooperado
        ) AS "id_cooperado:foreign_key",
        id_veiculo IS NOT NULL AND NOT EXISTS (
            FROM dim_veiculo d WHERE d.id_veiculo = t.id_veiculo
        ) AS "id_veiculo:foreign_key",
        volume_coletado_l <= 0 AS "volume_coletado_l:range",
        distancia_percorrida_km <= 0 AS "distancia_percorrida_km:range",
        temperatura_c NOT BETWEEN 2 AND 6 AS "temperatura_c:range",
        data_hora_coleta > TIMESTAMP '2025-04-01' AS "data_hora_coleta:range",
        (
            id_coleta NOT SIMILAR TO '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'
        ) AS "id_coleta:format",
        volume_coletado_l > (
            SELECT max(capacidade_carga_l) FROM dim_veiculo d WHERE d.id_veiculo = t.id_veiculo
        ) AS "volume_coletado_l:capacity"
    FROM fact_coleta t
    WINDOW same_key AS (PARTITION BY id_coleta)
),
lots AS (
    SELECT
        id_lote_recebimento IS NULL AS "id_lote_recebimento:not_null",
        id_veiculo IS NULL AS "id_veiculo:not_null",
        data_recebimento IS NULL AS "data_recebimento:not_null",
        acidez_ph IS NULL AS "acidez_ph:not_null",
        status_lote IS NULL AS "status_lote:not_null",
        count(id_lote_recebimento) OVER same_key > 1 AS "id_lote_recebimento:unique",
        id_veiculo IS NOT NULL AND NOT EXISTS (
            FROM dim_veiculo d WHERE d.id_veiculo = t.id_veiculo
        ) AS "id_veiculo:foreign_key",
        acidez_ph NOT BETWEEN 6.6 AND 6.8 AS "acidez_ph:range",
        status_lote NOT IN ('Aprovado', 'Rejeitado') AS "status_lote:allowed",
        (
            acidez_ph NOT BETWEEN 6.6 AND 6.8 AND status_lote IS DISTINCT FROM 'Rejeitado'
        ) AS "acidez_ph:verdict",
        (
            status_lote = if(motivo_rejeicao IS NULL, 'Rejeitado', 'Aprovado')
        ) AS "motivo_rejeicao:verdict"
    FROM fact_processamento t
    WINDOW same_key AS (PARTITION BY id_lote_recebimento)
),
counted AS (
    SELECT 'dim_cooperado' AS table_name, *
    FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM producers)
    UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    SELECT 'dim_veiculo' AS table_name, *
    FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM trucks)
    UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    SELECT 'fact_coleta' AS table_name, *
    FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM pickups)
    UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
    UNION ALL
    SELECT 'fact_processamento' AS table_name, *
    FROM (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM lots)
    UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
)
SELECT
    table_name,
    split_part(rule, ':', 1) AS column_name,
    split_part(rule, ':', 2) AS rule_name,
    checked,
    failed
FROM counted
