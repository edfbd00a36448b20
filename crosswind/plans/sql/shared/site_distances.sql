(
    -- Sites more than 0.02 degrees of latitude apart are over 2 km from each other.
    SELECT a.street, b.street AS neighbour,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
           ))) AS km
    FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02 AND a.street <> b.street
    WHERE a.lon IS NOT NULL AND b.lon IS NOT NULL
)
