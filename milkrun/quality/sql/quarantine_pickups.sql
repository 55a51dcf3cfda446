-- The pickups that break a rule, each with all of its reasons.
WITH judged AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(distancia_percorrida_km <= 0, 'bad_distance', NULL),
            if(id_coleta NOT SIMILAR TO '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}',
                'bad_id', NULL),
            if(volume_coletado_l <= 0, 'bad_volume', NULL),
            if(count(id_coleta) OVER (PARTITION BY id_coleta) > 1, 'duplicate_id', NULL),
            if(data_hora_coleta > TIMESTAMP '2025-04-01', 'future_time', NULL),
            if(id_coleta IS NULL OR id_cooperado IS NULL
                OR id_veiculo IS NULL OR data_hora_coleta IS NULL
                OR volume_coletado_l IS NULL OR distancia_percorrida_km IS NULL,
                'missing_value', NULL),
            if(volume_coletado_l > (
                SELECT max(capacidade_carga_l) FROM dim_veiculo d WHERE d.id_veiculo = t.id_veiculo
            ), 'over_capacity', NULL),
            if(id_cooperado IS NOT NULL AND NOT EXISTS (
                FROM dim_cooperado d WHERE d.id_cooperado = t.id_cooperado
            ), 'unknown_producer', NULL),
            if(id_veiculo IS NOT NULL AND NOT EXISTS (
                FROM dim_veiculo d WHERE d.id_veiculo = t.id_veiculo
            ), 'unknown_vehicle', NULL)
        ) AS reasons
    FROM fact_coleta t
)
SELECT * FROM judged WHERE reasons != ''
