-- Each pickup once per register row of its producer, with failed sensors filled and flagged.
SELECT
    id_coleta,
    id_cooperado,
    id_veiculo,
    data_hora_coleta,
    volume_coletado_l,
    ifnull(temperatura_c, 4) AS temperatura_c,
    (fact_coleta.temperatura_c IS NULL)::INTEGER AS flag_sensor_falho,
    distancia_percorrida_km
FROM fact_coleta
JOIN dim_cooperado USING (id_cooperado)
