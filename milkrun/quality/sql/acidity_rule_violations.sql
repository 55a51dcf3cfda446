-- Lots whose pH called for a rejection that did not happen.
SELECT *, if(acidez_ph < 6.6, 'acid', 'alkaline') AS side
FROM fact_processamento
WHERE acidez_ph NOT BETWEEN 6.6 AND 6.8 AND status_lote IS DISTINCT FROM 'Rejeitado'
