-- The pickups once each id's last feed row has replaced its earlier rows.
WITH fed AS (
    SELECT *
    FROM coleta_incremento
    WHERE id_coleta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_coleta ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
)
SELECT * FROM fact_coleta ANTI JOIN fed USING (id_coleta)
UNION ALL BY NAME
SELECT * EXCLUDE (id_evento, recebido_em) FROM fed
