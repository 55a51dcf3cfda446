-- The part of each farm's daily ceiling that its deliveries leave unused.
WITH silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM fact_coleta AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
farms AS (
    SELECT id_cooperado, max(capacidade_litros_dia) AS capacidade_litros_dia
    FROM dim_cooperado
    WHERE id_cooperado IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_cooperado,
    capacidade_litros_dia,
    count(DISTINCT data_operacao) AS active_days,
    sum(volume_coletado_l) AS litres,
    1 - litres / nullif(active_days * capacidade_litros_dia, 0) AS idle_share
FROM farms
LEFT JOIN silver USING (id_cooperado)
GROUP BY id_cooperado, capacidade_litros_dia
