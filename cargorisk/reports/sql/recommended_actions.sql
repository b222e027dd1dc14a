-- uses: assessed
SELECT level AS risk_level, action AS recommended_action,
       (SELECT count(*) FROM assessed WHERE risk_score = score) AS assessments
FROM levels
