-- The range of each known level: an excess lies in (excess_above, excess_to], and a precipitation
-- probability in [precip_from, precip_below). A null lies in no band.
SELECT * FROM (VALUES
    (4, 'Very High', 20, 9999, 80, 9999),
    (3, 'High', 10, 20, 60, 80),
    (2, 'Moderate', 0, 10, 40, 60),
    (1, 'Low', -9999, 0, -9999, 40)
) AS rows(score, level, excess_above, excess_to, precip_from, precip_below)
