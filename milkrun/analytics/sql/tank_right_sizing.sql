-- The smallest standard tank that carries each truck's load on 95% of its days.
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
loads AS (
    SELECT id_veiculo, tank, data_operacao, round(sum(volume_coletado_l), 2) AS litres
    FROM kept
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY id_veiculo) AS active_days,
        count(*) OVER (PARTITION BY id_veiculo ORDER BY litres) AS no_larger
    FROM loads
),
peaks AS (
    SELECT id_veiculo, tank, active_days, min(litres) AS p95_load_l
    FROM ranked
    WHERE 100 * no_larger >= 95 * active_days
    GROUP BY ALL
)
SELECT
    id_veiculo,
    tank AS capacidade_carga_l,
    active_days,
    p95_load_l,
    list_min([n FOR n IN [5000, 10000, 15000] IF n >= p95_load_l])::BIGINT AS fitting_tank_l,
    coalesce(['smaller', 'keep', 'larger'][2 + sign(fitting_tank_l - tank)], 'split') AS advice
FROM peaks
