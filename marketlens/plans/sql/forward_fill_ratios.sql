-- last known P/E and yield carried forward within a series
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily)
SELECT series_id, obs_date,
       last_value(pe IGNORE NULLS) OVER w AS pe_filled,
       last_value(dividend_yield IGNORE NULLS) OVER w AS dividend_yield_filled
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
