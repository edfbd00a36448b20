WITH RECURSIVE congested AS (
    SELECT hour_start, street, mean_score
    FROM {hourly_scores} JOIN sites USING (street)
    WHERE mean_score >= 80 AND lat IS NOT NULL AND lon IS NOT NULL
), links AS (
    SELECT c.hour_start, d.street, d.neighbour FROM {site_distances} d JOIN congested c ON c.street = d.neighbour
    WHERE km <= 1
), reachable AS (
    SELECT *, street AS other FROM congested
    UNION
    SELECT r.hour_start, r.street, r.mean_score, l.neighbour
    FROM reachable r JOIN links l ON l.hour_start = r.hour_start AND l.street = r.other
)
SELECT hour_start, street, mean_score, min(other) AS zone_id, count(*) AS zone_sites FROM reachable GROUP BY ALL
