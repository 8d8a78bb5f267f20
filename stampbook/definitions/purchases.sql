-- Each point-issuing transaction once.
SELECT * FROM transactions WHERE is_purchase
