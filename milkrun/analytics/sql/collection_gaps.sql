-- Pickup days that came more than three days after the producer's pickup day before. A gap with
-- an end outside the extract's period is a clock fault, not a wait.
WITH visits AS (
    SELECT
        id_cooperado,
        data_hora_coleta::DATE AS data_operacao,
        sum(volume_coletado_l) AS litres,
        max(temperatura_c) AS peak_c,
        bool_or(data_hora_coleta BETWEEN '2025-01-01' AND '2025-04-01') AS in_period
    FROM fact_coleta
    GROUP BY ALL
)
SELECT
    this.* EXCLUDE (in_period),
    earlier.data_operacao AS previous_day,
    NOT (this.in_period AND earlier.in_period) AS clock_fault,
    if(clock_fault, NULL, this.data_operacao - earlier.data_operacao)::INTEGER AS days_waited
FROM visits this
ASOF JOIN visits earlier
    ON this.id_cooperado = earlier.id_cooperado AND this.data_operacao > earlier.data_operacao
WHERE this.data_operacao - earlier.data_operacao > 3
