-- Daily litres per producer and truck, from each id's first on-time feed row.
WITH counted AS (
    SELECT *
    FROM coleta_incremento
    WHERE id_coleta IS NOT NULL
        AND data_hora_coleta BETWEEN recebido_em - INTERVAL 48 HOUR AND recebido_em
    QUALIFY row_number() OVER (PARTITION BY id_coleta ORDER BY recebido_em, id_evento) = 1
)
SELECT
    id_cooperado,
    id_veiculo,
    data_hora_coleta::DATE AS data_operacao,
    count(*) AS pickups,
    sum(volume_coletado_l) AS volume_enviado_lt
FROM counted
SEMI JOIN dim_cooperado USING (id_cooperado)
GROUP BY ALL
