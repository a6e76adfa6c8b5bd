-- usable valuation rows: features and price target
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, obs_date, pe, dividend_yield, pb, price AS target
FROM m WHERE price IS NOT NULL AND pe IS NOT NULL AND dividend_yield IS NOT NULL AND pb IS NOT NULL
