-- Lots, litres and freight lost to each rejection reason.
WITH silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
trucks AS (
    SELECT id_veiculo, max(capacidade_carga_l) AS tank, max(custo_fixo_km) AS cost
    FROM dim_veiculo
    GROUP BY id_veiculo
),
loads AS (
    SELECT
        id_veiculo,
        data_operacao,
        sum(volume_coletado_l) AS litres,
        sum(distancia_percorrida_km * cost) AS freight
    FROM silver
    LEFT JOIN trucks USING (id_veiculo)
    GROUP BY ALL
),
rejected AS (
    SELECT motivo_rejeicao, id_veiculo, data_recebimento AS data_operacao, count(*) AS n
    FROM fact_processamento
    WHERE status_lote = 'Rejeitado'
    GROUP BY ALL
)
SELECT
    motivo_rejeicao,
    sum(n)::BIGINT AS lots,
    count(*) FILTER (id_veiculo IS NOT NULL AND data_operacao IS NOT NULL) AS truck_days,
    coalesce(sum(litres), 0) AS lost_litres,
    coalesce(sum(freight), 0) AS lost_freight_rs
FROM rejected
LEFT JOIN loads USING (id_veiculo, data_operacao)
GROUP BY ALL
