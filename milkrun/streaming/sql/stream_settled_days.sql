-- Daily litres per registered producer and truck, from each id's first on-time feed row, for the
-- days that ended 48 hours or more before the newest receipt.
WITH counted AS (
    SELECT *, data_hora_coleta::DATE AS data_operacao
    FROM coleta_incremento
    WHERE id_coleta IS NOT NULL
        AND data_hora_coleta BETWEEN recebido_em - INTERVAL 48 HOUR AND recebido_em
    QUALIFY row_number() OVER (PARTITION BY id_coleta ORDER BY recebido_em, id_evento) = 1
)
SELECT
    id_cooperado,
    id_veiculo,
    data_operacao,
    count(*) AS pickups,
    sum(volume_coletado_l) AS volume_enviado_lt
FROM counted
SEMI JOIN dim_cooperado USING (id_cooperado)
WHERE data_operacao + 3 <= (SELECT max(recebido_em) FROM coleta_incremento)
GROUP BY ALL
