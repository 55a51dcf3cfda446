-- Each truck-day's freight shared out by volume, totalled per producer.
WITH silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
spoiled AS (
    SELECT DISTINCT id_veiculo, data_recebimento AS data_operacao, true AS rejected
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
),
trucks AS (
    SELECT id_veiculo, max(capacidade_carga_l) AS tank, max(custo_fixo_km) AS cost
    FROM dim_veiculo
    GROUP BY id_veiculo
),
kept AS (
    SELECT
        *,
        volume_coletado_l / sum(volume_coletado_l) OVER truck_day AS portion,
        cost * sum(distancia_percorrida_km) OVER truck_day AS freight
    FROM silver
    JOIN trucks USING (id_veiculo)
    WHERE data_operacao IS NOT NULL
        AND volume_coletado_l > 0 AND distancia_percorrida_km > 0 AND cost > 0
    WINDOW truck_day AS (PARTITION BY id_veiculo, data_operacao)
)
SELECT
    id_cooperado,
    sum(volume_coletado_l) AS litres,
    sum(portion * freight) AS freight_rs,
    sum(if(rejected, portion * freight, 0)) AS lost_freight_rs,
    freight_rs / litres AS cost_per_litre_rs
FROM kept
LEFT JOIN spoiled USING (id_veiculo, data_operacao)
GROUP BY id_cooperado
