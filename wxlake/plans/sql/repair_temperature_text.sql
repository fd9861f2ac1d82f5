SELECT raw, NOT contains(raw, '.') AS repaired, CASE WHEN isfinite(v) THEN v END AS value
FROM (
    SELECT raw,
           CASE WHEN contains(raw, '.') THEN TRY_CAST(raw AS DOUBLE)
                WHEN regexp_matches(raw, '[eE]') THEN TRY_CAST(raw AS DOUBLE) * pow(10, 3 - length(raw))
                              ELSE TRY_CAST(raw || 'E' || CAST(3 - length(raw) AS VARCHAR) AS DOUBLE) END AS v
    FROM (SELECT DISTINCT raw FROM cells WHERE metric = 'temperature' AND raw IS NOT NULL AND raw <> '')
)
