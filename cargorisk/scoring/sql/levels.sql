-- The five risk levels with their scores and recommended actions.
SELECT * FROM (VALUES
    (4, 'Very High', 'IMMEDIATE ACTION REQUIRED — halt warehouse intake/dispatch for this cargo type. Contact operations manager and initiate emergency temperature/humidity controls.'),
    (3, 'High', 'Escalate to operations manager. Inspect active cargo for signs of spoilage or degradation. Increase monitoring to every 30 minutes and prepare contingency cooling.'),
    (2, 'Moderate', 'Increase monitoring frequency. Verify refrigeration units are operating within spec and review cargo placement to minimise ambient exposure.'),
    (1, 'Low', 'Normal operations. Continue standard monitoring schedule.'),
    (0, 'Unknown', 'Risk could not be assessed — verify sensor data and cargo threshold records before resuming normal operations.')
) AS rows(score, level, action)
