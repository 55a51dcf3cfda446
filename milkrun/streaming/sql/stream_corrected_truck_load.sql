-- Each truck-day's load, from each id's last feed row.
WITH standing AS (
    SELECT *
    FROM coleta_incremento
    WHERE id_coleta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_coleta ORDER BY recebido_em DESC, id_evento DESC
    ) = 1
),
trucks AS (
    SELECT id_veiculo, max(capacidade_carga_l) AS tank, max(custo_fixo_km) AS cost
    FROM dim_veiculo
    GROUP BY id_veiculo
)
SELECT
    id_veiculo,
    data_hora_coleta::DATE AS data_operacao,
    count(*) AS stops,
    round(coalesce(sum(volume_coletado_l), 0), 2) AS litres,
    litres > tank AS over_capacity
FROM standing
LEFT JOIN trucks USING (id_veiculo)
WHERE id_veiculo IS NOT NULL AND data_hora_coleta IS NOT NULL
GROUP BY id_veiculo, data_operacao, tank
