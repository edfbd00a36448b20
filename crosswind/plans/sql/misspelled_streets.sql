WITH unlisted AS (
    SELECT street, count(*) FILTER (is_traffic) AS traffic_rows, count(*) FILTER (NOT is_traffic) AS weather_rows
    FROM (SELECT street, true AS is_traffic FROM {traffic_rows} UNION ALL SELECT street, false FROM {weather_rows})
    WHERE street NOT IN (SELECT street FROM sites)
    GROUP BY street
), names AS (
    SELECT *, list_transform(range(length(name)), lambda i: left(name, i) || substr(name, i + 2)) AS less_one
    FROM (
        SELECT street, false AS listed, lower(trim(street, ' ')) AS name FROM unlisted
        UNION ALL
        SELECT street, true, lower(trim(street, ' ')) FROM sites
    )
), best AS (
    SELECT a.street, b.street AS site,
           CASE WHEN a.name = b.name THEN 1 WHEN a.name IN b.less_one OR b.name IN a.less_one THEN 2
                WHEN starts_with(a.name, b.name || '_') THEN 3 END AS kind
    FROM names a JOIN names b ON b.listed > a.listed
    WHERE kind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.street ORDER BY kind, site) = 1
)
SELECT unlisted.*, site, ['case_or_padding', 'one_character', 'added_suffix'][kind] AS "match"
FROM unlisted LEFT JOIN best USING (street)
