WITH objects AS (
    SELECT 'export' AS store, object_key, size_bytes, modified_at FROM export_listing
    UNION ALL
    SELECT 'landing', object_key, octet_length(body), modified_at FROM landing_files
)
SELECT store, object_key,
       regexp_replace(object_key, '[^/]*$', '') AS folder,
       regexp_extract(object_key, '[^/]*$') AS file_name,
       size_bytes, modified_at,
       try_cast(concat_ws('-', dated.y, dated.m, dated.d) AS DATE) AS partition_date,
       try_cast(regexp_extract(file_name, '^(\d{1,18})\.csv$', 1) AS BIGINT) AS batch_no
FROM (
    SELECT *,
           regexp_extract(
               object_key, '(?:^|/)year=(\d{4})/month=(\d\d?)/day=(\d\d?)/[^/]*$', ['y', 'm', 'd']
           ) AS dated
    FROM objects
)
