-- Each truck-day's occupancy, and when its load first exceeded the tank.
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
),
filling AS (
    SELECT *, sum(volume_coletado_l) OVER so_far AS aboard
    FROM kept
    WINDOW so_far AS (PARTITION BY id_veiculo, data_operacao ORDER BY data_hora_coleta)
)
SELECT
    id_veiculo,
    data_operacao,
    tank AS capacidade_carga_l,
    count(*) AS stops,
    sum(volume_coletado_l) AS litres,
    100 * litres / tank AS occupancy_pct,
    min(data_hora_coleta) FILTER (round(aboard, 2) > tank) AS overflow_at
FROM filling
GROUP BY id_veiculo, data_operacao, tank
