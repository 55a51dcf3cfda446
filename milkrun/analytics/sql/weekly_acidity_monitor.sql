-- Each truck's lot pH per week, beside the median of the week before.
WITH weeks AS (
    SELECT
        id_veiculo,
        date_trunc('week', data_recebimento)::DATE AS week_start,
        count(*) AS lots,
        count(*) FILTER (acidez_ph < 6.6) AS acid_lots,
        count(*) FILTER (acidez_ph > 6.8) AS alkaline_lots,
        min(acidez_ph) AS min_ph,
        median(acidez_ph) AS median_ph,
        max(acidez_ph) AS max_ph
    FROM fact_processamento
    WHERE id_veiculo IS NOT NULL AND data_recebimento IS NOT NULL AND acidez_ph IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.median_ph AS previous_median_ph
FROM weeks this
LEFT JOIN weeks earlier
    ON earlier.id_veiculo = this.id_veiculo AND earlier.week_start = this.week_start - 7
