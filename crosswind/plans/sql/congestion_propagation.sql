WITH pairs AS (SELECT street, neighbour, unnest([0, 1, 2]) AS lag_hours FROM {site_distances} WHERE km <= 1)
SELECT p.street, neighbour, lag_hours, count(b.mean_score) AS hours,
       CASE WHEN hours >= 24 AND count(DISTINCT b.mean_score) > 1
                 AND count(DISTINCT a.mean_score) FILTER (b.mean_score IS NOT NULL) > 1
            THEN corr(a.mean_score, b.mean_score) END AS correlation
FROM pairs p
LEFT JOIN {hourly_scores} a ON a.street = p.street
LEFT JOIN {hourly_scores} b ON b.street = p.neighbour AND b.hour_start = a.hour_start + to_hours(lag_hours)
GROUP BY p.street, neighbour, lag_hours
