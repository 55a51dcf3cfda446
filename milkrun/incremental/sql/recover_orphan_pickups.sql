-- Pickups of unregistered producers, and when the feed first named each producer.
WITH registered AS (
    SELECT id_cooperado, min(recebido_em) AS released_at FROM cooperado_incremento GROUP BY ALL
)
SELECT
    id_coleta,
    id_cooperado,
    id_veiculo,
    data_hora_coleta,
    volume_coletado_l,
    ifnull(temperatura_c, 4) AS temperatura_c,
    (fact_coleta.temperatura_c IS NULL)::INTEGER AS flag_sensor_falho,
    distancia_percorrida_km,
    released_at
FROM fact_coleta
ANTI JOIN dim_cooperado USING (id_cooperado)
LEFT JOIN registered USING (id_cooperado)
