-- up / down / neutral against the previous trading day
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, obs_date,
       CASE WHEN price > lag(price) OVER w THEN 'up' WHEN price < lag(price) OVER w THEN 'down' ELSE 'neutral' END AS price_dir,
       CASE WHEN pe > lag(pe) OVER w THEN 'up' WHEN pe < lag(pe) OVER w THEN 'down' ELSE 'neutral' END AS pe_dir,
       CASE WHEN dividend_yield > lag(dividend_yield) OVER w THEN 'up' WHEN dividend_yield < lag(dividend_yield) OVER w THEN 'down' ELSE 'neutral' END AS dividend_yield_dir
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
