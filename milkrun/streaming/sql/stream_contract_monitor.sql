-- Feed rows and their faults per hour of receipt.
SELECT
    date_trunc('hour', recebido_em) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (
        id_coleta IS NULL OR id_cooperado IS NULL
        OR id_veiculo IS NULL OR data_hora_coleta IS NULL
        OR volume_coletado_l IS NULL OR distancia_percorrida_km IS NULL
    ) AS missing_value,
    count(feed.id_cooperado) - count(producers.id_cooperado) AS unknown_producer,
    count(feed.id_veiculo) - count(trucks.id_veiculo) AS unknown_vehicle,
    count(*) FILTER (volume_coletado_l <= 0 OR distancia_percorrida_km <= 0) AS bad_measure,
    count(*) FILTER (data_hora_coleta > recebido_em) AS future_time,
    count(*) - count(temperatura_c) AS sensor_failed,
    count(*) FILTER (temperatura_c NOT BETWEEN 2 AND 6) AS temperature_out
FROM coleta_incremento feed
LEFT JOIN (SELECT DISTINCT id_cooperado FROM dim_cooperado) producers USING (id_cooperado)
LEFT JOIN (SELECT DISTINCT id_veiculo FROM dim_veiculo) trucks USING (id_veiculo)
GROUP BY hour_start
