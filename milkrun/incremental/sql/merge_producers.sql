-- The producer register once the feed is merged in.
WITH fed AS (
    SELECT *
    FROM cooperado_incremento
    WHERE id_cooperado IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_cooperado ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
merged AS (
    SELECT * FROM dim_cooperado ANTI JOIN fed USING (id_cooperado)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id_evento, recebido_em), recebido_em AS updated_at FROM fed
)
SELECT * REPLACE (coalesce(estado, 'MG') AS estado) FROM merged
