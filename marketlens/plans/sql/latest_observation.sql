-- each series' latest day and that day's values
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, obs_date, price, pe, pb, dividend_yield
FROM m QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) = 1
