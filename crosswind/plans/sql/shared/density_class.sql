CASE WHEN {score} < 40 THEN 'low' WHEN {score} < 80 THEN 'medium' ELSE 'high' END
