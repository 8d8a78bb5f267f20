WITH records AS (
    SELECT [
        coalesce(field, '')
        FOR field IN [card_no, assign_date::VARCHAR, mobile, mobile_original, first_name, email]
    ] AS fields
    FROM cards
)
SELECT 'minimal' AS dialect, array_to_string([
    CASE WHEN regexp_matches(field, '[,''\r\n]') THEN '''' || field || '''' ELSE field END
    FOR field IN [replace(replace(raw, '\', '\\'), '''', '''''') FOR raw IN fields]
], ',') AS record
FROM records
UNION ALL
SELECT 'all', array_to_string(['"' || replace(field, '"', '""') || '"' FOR field IN fields], ',')
FROM records
UNION ALL
SELECT 'none', array_to_string([regexp_replace(field, '[,+\r\n]', '+\0', 'g') FOR field IN fields], ',')
FROM records
