-- The fleet mart, rebuilt whole from the pickups as the feed leaves them.
WITH fed_pickups AS (
    SELECT *
    FROM coleta_incremento
    WHERE id_coleta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_coleta ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
pickups AS (
    SELECT * FROM fact_coleta ANTI JOIN fed_pickups USING (id_coleta)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id_evento, recebido_em) FROM fed_pickups
),
silver AS (
    SELECT pickup.*, data_hora_coleta::DATE AS data_operacao
    FROM pickups AS pickup
    JOIN dim_cooperado USING (id_cooperado)
),
trucks AS (
    SELECT
        placa,
        capacidade_carga_l,
        custo_fixo_km,
        count(id_coleta) AS stops,
        count(DISTINCT data_operacao) AS days,
        sum(distancia_percorrida_km) AS km,
        sum(volume_coletado_l) AS litres,
        count(*) - count(temperatura_c) AS failed_sensors
    FROM silver
    JOIN dim_veiculo USING (id_veiculo)
    GROUP BY ALL
)
SELECT
    placa,
    capacidade_carga_l,
    stops AS qtd_paradas_coleta,
    days AS dias_operacao,
    round(km, 1) AS km_total_rodado,
    round(km * custo_fixo_km, 2) AS custo_total_frete_rs,
    round(litres / nullif(days * capacidade_carga_l, 0) * 100, 2) AS taxa_ocupacao_pct,
    round(km * custo_fixo_km / nullif(litres, 0), 4) AS custo_por_litro_rs,
    failed_sensors AS alertas_sensor_temp
FROM trucks
