-- per-series z-scores with population deviation (1 where 0)
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, pb, dividend_yield FROM index_daily),
u AS (SELECT * FROM m WHERE price IS NOT NULL AND pe IS NOT NULL AND dividend_yield IS NOT NULL AND pb IS NOT NULL)
SELECT series_id, obs_date,
  (pe - avg(pe) OVER s) / CASE WHEN stddev_pop(pe) OVER s = 0 THEN 1 ELSE stddev_pop(pe) OVER s END AS z_pe,
  (dividend_yield - avg(dividend_yield) OVER s) / CASE WHEN stddev_pop(dividend_yield) OVER s = 0 THEN 1 ELSE stddev_pop(dividend_yield) OVER s END AS z_dividend_yield,
  (pb - avg(pb) OVER s) / CASE WHEN stddev_pop(pb) OVER s = 0 THEN 1 ELSE stddev_pop(pb) OVER s END AS z_pb
FROM u WINDOW s AS (PARTITION BY series_id)
