-- The nearest listed name, within two edits, to each unknown spelling.
-- DuckDB counts edits in bytes, so this holds for names that fold to ASCII.
WITH listed AS (
    SELECT municipio AS name, lower(trim(strip_accents(municipio), ' ')) AS folded
    FROM ref_municipio
),
spellings AS (
    SELECT municipio, lower(trim(strip_accents(municipio), ' ')) AS typed, count(*) AS producer_rows
    FROM dim_cooperado
    WHERE municipio IS NOT NULL
    GROUP BY ALL
)
SELECT
    municipio,
    producer_rows,
    name AS suggestion,
    levenshtein(typed, folded)::INT AS edit_distance
FROM spellings
LEFT JOIN listed ON levenshtein(typed, folded) <= 2
WHERE typed NOT IN (SELECT folded FROM listed)
QUALIFY row_number() OVER (PARTITION BY municipio ORDER BY edit_distance, name) = 1
