-- The stored history, rated for every stored pair.
-- uses: stored_exposures as exposures, rated
SELECT * FROM rated
