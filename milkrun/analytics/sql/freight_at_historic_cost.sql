-- Monthly freight per truck at the cost known on each day, and at today's cost.
WITH dated AS (
    SELECT *, data_hora_coleta::DATE AS data_operacao FROM fact_coleta
),
trucks AS (
    SELECT id_veiculo, max(capacidade_carga_l) AS tank, max(custo_fixo_km) AS cost
    FROM dim_veiculo
    GROUP BY id_veiculo
),
prices AS (
    SELECT id_veiculo, data_snapshot AS data_operacao, max(custo_fixo_km) AS price
    FROM veiculo_snapshot
    WHERE custo_fixo_km IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_veiculo,
    date_trunc('month', data_operacao)::DATE AS month_start,
    count(*) AS pickups,
    count(*) - count(price) AS unpriced_pickups,
    sum(distancia_percorrida_km) AS km,
    sum(distancia_percorrida_km * price) AS historic_freight_rs,
    km * any_value(cost) AS current_freight_rs
FROM dated
ASOF LEFT JOIN prices USING (id_veiculo, data_operacao)
LEFT JOIN trucks USING (id_veiculo)
WHERE id_veiculo IS NOT NULL AND data_operacao IS NOT NULL AND distancia_percorrida_km IS NOT NULL
GROUP BY id_veiculo, month_start
