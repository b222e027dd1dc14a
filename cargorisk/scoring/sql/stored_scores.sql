-- The stored assessments, each with the score of the level that it was given.
-- uses: levels
SELECT stored_assessments.*, coalesce(score, 0) AS risk_score
FROM stored_assessments LEFT JOIN levels ON level = risk_level
