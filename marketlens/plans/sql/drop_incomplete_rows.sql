-- market rows with all four values present
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT * FROM m WHERE price IS NOT NULL AND pe IS NOT NULL AND pb IS NOT NULL AND dividend_yield IS NOT NULL
