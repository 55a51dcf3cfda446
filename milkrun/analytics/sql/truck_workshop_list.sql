-- The trucks with so many warm or missing readings that, at a rate of 5%, the Chernoff bound on
-- their chance is below 0.05 shared among all trucks and both parts.
WITH trucks AS (
    SELECT
        id_veiculo,
        count(*) AS stops,
        count(*) FILTER (temperatura_c > 6) AS warm_readings,
        count(*) - count(temperatura_c) AS missing_readings
    FROM fact_coleta
    WHERE id_veiculo IS NOT NULL
    GROUP BY id_veiculo
),
parts AS (
    SELECT *, 'refrigeration' AS part, warm_readings AS k, stops - missing_readings AS n FROM trucks
    UNION ALL
    SELECT *, 'sensor', missing_readings, stops FROM trucks
)
SELECT
    id_veiculo,
    stops,
    warm_readings,
    missing_readings,
    bool_or(part = 'refrigeration') AS service_refrigeration,
    bool_or(part = 'sensor') AS service_sensor
FROM parts
WHERE k > 0.05 * n
    AND pow(pow(0.05 * n / k, k / n) * pow(0.95 * n / (n - k), (n - k) / n), n)
        < 0.05 / (SELECT count(*) FROM parts)
GROUP BY ALL
