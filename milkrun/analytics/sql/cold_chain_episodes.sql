-- Runs of three or more warm, cold or missing readings on one truck.
WITH stops AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY id_veiculo
            ORDER BY data_hora_coleta, id_coleta NULLS LAST, temperatura_c NULLS LAST
        ) AS stop_no,
        CASE
            WHEN temperatura_c > 6 THEN 'warm'
            WHEN temperatura_c < 2 THEN 'cold'
            WHEN temperatura_c IS NULL THEN 'no_reading'
            ELSE 'normal'
        END AS kind
    FROM fact_coleta
    WHERE id_veiculo IS NOT NULL AND data_hora_coleta IS NOT NULL
),
turns AS (
    SELECT *, kind != lag(kind) OVER (PARTITION BY id_veiculo ORDER BY stop_no) AS turned
    FROM stops
),
runs AS (
    SELECT *, count(*) FILTER (turned) OVER (PARTITION BY id_veiculo ORDER BY stop_no) AS run
    FROM turns
)
SELECT
    id_veiculo,
    (row_number() OVER (PARTITION BY id_veiculo ORDER BY run))::INTEGER AS episode_no,
    kind,
    min(data_hora_coleta) AS started_at,
    max(data_hora_coleta) AS ended_at,
    count(*) AS pickups,
    sum(volume_coletado_l) AS litres
FROM runs
WHERE kind != 'normal'
GROUP BY id_veiculo, run, kind
HAVING count(*) >= 3
