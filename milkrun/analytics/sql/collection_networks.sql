-- The networks that regular trucks form among producers.
WITH RECURSIVE visits AS (
    SELECT id_cooperado, id_veiculo, count(*) AS n
    FROM fact_coleta
    WHERE id_cooperado IS NOT NULL AND id_veiculo IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT * FROM visits QUALIFY 5 * n >= sum(n) OVER (PARTITION BY id_cooperado)
),
reach AS (
    SELECT id_cooperado, id_cooperado AS origin FROM visits
    UNION
    SELECT onward.id_cooperado, origin
    FROM reach
    JOIN links USING (id_cooperado)
    JOIN links onward USING (id_veiculo)
    WHERE origin < onward.id_cooperado
),
members AS (
    SELECT id_cooperado, min(origin) AS network_id FROM reach GROUP BY ALL
),
fleets AS (
    SELECT network_id, count(DISTINCT id_veiculo) AS network_trucks
    FROM members
    LEFT JOIN links USING (id_cooperado)
    GROUP BY ALL
)
SELECT
    id_cooperado,
    network_id,
    count(*) OVER (PARTITION BY network_id) AS network_producers,
    network_trucks
FROM members
JOIN fleets USING (network_id)
