-- The outbound objects that lie in a feed's folder for a real day.
SELECT *
FROM (
    SELECT part.feed, try_cast(concat_ws('-', part.y, part.m, part.d) AS DATE) AS day,
           part.name, size_bytes
    FROM (
        SELECT size_bytes,
               regexp_extract(
                   object_key,
                   '^txn/type=([^/]+)/year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/([^/]*)$',
                   ['feed', 'y', 'm', 'd', 'name']
               ) AS part
        FROM export_listing
    )
)
WHERE day IS NOT NULL
