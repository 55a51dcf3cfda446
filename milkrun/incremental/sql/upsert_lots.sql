-- The lots once the feed is applied, with how each one changed.
WITH fed AS (
    SELECT *
    FROM processamento_incremento
    WHERE id_lote_recebimento IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_lote_recebimento ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
compared AS (
    SELECT
        *,
        EXISTS (
            FROM fact_processamento lot WHERE lot.id_lote_recebimento = fed.id_lote_recebimento
        ) AS known,
        EXISTS (
            FROM fact_processamento lot
            WHERE lot.id_lote_recebimento = fed.id_lote_recebimento
                AND lot.status_lote IS NOT DISTINCT FROM fed.status_lote
        ) AS confirmed
    FROM fed
)
SELECT *, 'kept' AS outcome, false AS verdict_changed
FROM fact_processamento
ANTI JOIN fed USING (id_lote_recebimento)
UNION ALL BY NAME
SELECT
    * EXCLUDE (id_evento, recebido_em, known, confirmed),
    if(known, 'replaced', 'inserted') AS outcome,
    known AND NOT confirmed AS verdict_changed
FROM compared
