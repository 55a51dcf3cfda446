-- Each truck's occupancy and cost per litre against the medians for its tank size.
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
kept AS (
    SELECT *
    FROM silver
    JOIN trucks USING (id_veiculo)
    WHERE data_operacao IS NOT NULL AND volume_coletado_l > 0 AND tank > 0
        AND distancia_percorrida_km > 0 AND cost > 0
),
measured AS (
    SELECT
        id_veiculo,
        tank AS capacidade_carga_l,
        100 * sum(volume_coletado_l) / (count(DISTINCT data_operacao) * tank) AS occupancy_pct,
        sum(distancia_percorrida_km) * cost / sum(volume_coletado_l) AS cost_per_litre_rs
    FROM kept
    GROUP BY id_veiculo, tank, cost
)
SELECT
    *,
    median(occupancy_pct) OVER peers AS peer_occupancy_pct,
    median(cost_per_litre_rs) OVER peers AS peer_cost_per_litre_rs,
    occupancy_pct < peer_occupancy_pct - 1e-9 AS underused,
    cost_per_litre_rs > peer_cost_per_litre_rs + 1e-9 AS expensive
FROM measured
WINDOW peers AS (PARTITION BY capacidade_carga_l)
