-- Per month, the milk and freight lost to rejections, and the freight spent on empty tank space.
WITH truck_days AS (
    SELECT
        id_veiculo,
        data_hora_coleta::DATE AS data_recebimento,
        sum(volume_coletado_l) AS load_l,
        coalesce(sum(distancia_percorrida_km) FILTER (distancia_percorrida_km > 0), 0) AS km
    FROM fact_coleta
    SEMI JOIN dim_cooperado USING (id_cooperado)
    WHERE id_veiculo IS NOT NULL AND data_hora_coleta IS NOT NULL AND volume_coletado_l > 0
    GROUP BY ALL
),
priced AS (
    SELECT id_veiculo, max(capacidade_carga_l) AS tank, max(custo_fixo_km) AS cost
    FROM dim_veiculo
    GROUP BY ALL
    HAVING tank > 0 AND cost > 0
),
rejections AS (
    SELECT DISTINCT id_veiculo, data_recebimento, true AS rejected
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
)
SELECT
    date_trunc('month', data_recebimento)::DATE AS month_start,
    sum(load_l) AS litres,
    coalesce(sum(km * cost), 0) AS freight_rs,
    count(*) - count(cost) AS unpriced_truck_days,
    coalesce(sum(load_l * 2.5) FILTER (rejected), 0) AS discarded_milk_rs,
    coalesce(sum(km * cost) FILTER (rejected), 0) AS rejected_freight_rs,
    coalesce(sum(km * cost * (1 - load_l / tank)) FILTER (rejected IS NULL AND load_l < tank), 0)
        AS empty_tank_freight_rs,
    discarded_milk_rs + rejected_freight_rs + empty_tank_freight_rs AS loss_rs
FROM truck_days
LEFT JOIN priced USING (id_veiculo)
LEFT JOIN rejections USING (id_veiculo, data_recebimento)
GROUP BY month_start
