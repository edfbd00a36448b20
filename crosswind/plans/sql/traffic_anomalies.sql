WITH readings AS (
    SELECT street, execution_time, score, execution_hour, day_of_week IN ('Saturday', 'Sunday') AS weekend
    FROM {live_scores}
), centred AS (
    SELECT * FROM readings NATURAL JOIN (
        SELECT street, execution_hour, weekend, list(score ORDER BY score)[(count(*) + 1) // 2] AS usual_score
        FROM readings
        GROUP BY street, execution_hour, weekend
        HAVING count(*) >= 8
    )
), spreads AS (
    SELECT street, execution_hour, weekend, list_sort(list(abs(score - usual_score)))[(count(*) + 1) // 2] AS spread
    FROM centred
    GROUP BY street, execution_hour, weekend
)
SELECT street, execution_time, score, usual_score, spread, if(score > usual_score, 'above', 'below') AS direction
FROM centred NATURAL JOIN spreads
WHERE spread > 0 AND abs(score - usual_score) > 6 * spread
