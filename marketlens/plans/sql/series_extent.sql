-- date span, price range and row count per series
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
       min(price) AS min_price, max(price) AS max_price, count(*) AS n_rows
FROM m GROUP BY 1
