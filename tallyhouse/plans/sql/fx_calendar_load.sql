WITH quotes AS (
    SELECT try_cast(line_text[:10] AS DATE) AS rate_date, max(try_cast(line_text[12:] AS DOUBLE)) AS usdngn
    FROM fx_lines
    WHERE regexp_full_match(line_text, '\d{4}-\d\d-\d\d,\d+(\.\d+)?')
    GROUP BY rate_date
    HAVING rate_date >= DATE '0001-01-01' AND usdngn > 0
)
SELECT day, rate_date, usdngn, rate_date < day AS rate_is_stale
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day)
ASOF LEFT JOIN quotes ON day >= rate_date
