-- day-over-day change of each value within a series
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, obs_date,
       price - lag(price) OVER w AS price_delta,
       pe - lag(pe) OVER w AS pe_delta,
       pb - lag(pb) OVER w AS pb_delta,
       dividend_yield - lag(dividend_yield) OVER w AS dividend_yield_delta
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
