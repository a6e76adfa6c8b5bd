-- return and CAGR of buying each day, valued at the series' quote
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily),
r AS (
  SELECT m.series_id, m.obs_date, m.price, q.current_price, q.as_of,
         CAST(q.as_of - m.obs_date AS INTEGER) AS days
  FROM m LEFT JOIN index_quotes q USING (series_id))
SELECT series_id, obs_date, price, current_price, as_of, days,
       CASE WHEN price <> 0 AND isfinite((current_price - price) / price * 100) THEN (current_price - price) / price * 100 END AS return_pct,
       CASE WHEN price <> 0 AND days <> 0 AND current_price / price >= 0
                 AND isfinite((pow(current_price / price, 365.0 / days) - 1) * 100)
            THEN (pow(current_price / price, 365.0 / days) - 1) * 100 END AS cagr_pct
FROM r
