-- what indexes returned over one, three and five years after days in each valuation zone
WITH m AS (SELECT DISTINCT series_id, obs_date, price, pe, dividend_yield FROM index_daily WHERE price > 0),
s AS (
  SELECT m.*, coalesce(z.zone, '-') AS zone FROM m LEFT JOIN valuation_zones z
    ON m.pe BETWEEN z.pe_min AND z.pe_max AND m.dividend_yield BETWEEN z.dy_min AND z.dy_max
  WHERE pe IS NOT NULL AND dividend_yield IS NOT NULL),
w AS (SELECT s.*, h AS horizon_years, s.obs_date + (365 * h)::INTEGER AS due FROM s, unnest([1, 3, 5]) AS t(h)),
r AS (
  SELECT w.series_id, w.zone, horizon_years, m.price < w.price AS lost,
    100 * (power(m.price / w.price, 365.0 / (m.obs_date - w.obs_date)) - 1) AS cagr_pct
  FROM w ASOF JOIN m ON w.series_id = m.series_id AND w.due <= m.obs_date),
b AS (SELECT * FROM r UNION ALL SELECT * REPLACE ('*' AS zone) FROM r)
SELECT zone, horizon_years, count(*) AS n_days, count(DISTINCT series_id) AS n_series,
  median(cagr_pct) AS median_cagr_pct, avg(cagr_pct) AS mean_cagr_pct, avg(lost::INTEGER) AS loss_share
FROM b GROUP BY ALL
