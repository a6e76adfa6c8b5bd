-- per series: copies, missing days, gaps, and incomplete, stale and late rows of the delivered feed
WITH m AS (SELECT series_id, obs_date, price, pe, pb, dividend_yield, received_at, count(*) AS delivered FROM index_daily GROUP BY ALL),
d AS (
  SELECT *, obs_date - lag(obs_date) OVER w AS gap,
    price = lag(price) OVER w AND pe = lag(pe) OVER w AND dividend_yield = lag(dividend_yield) OVER w AS still
  FROM m WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)),
s AS (
  SELECT series_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_days, sum(delivered)::BIGINT - count(*) AS n_copies,
    max(gap)::INTEGER AS max_gap_days,
    count(*) FILTER (price IS NULL OR pe IS NULL OR pb IS NULL OR dividend_yield IS NULL) AS n_incomplete,
    count(*) FILTER (still) AS n_stale,
    count(*) FILTER (received_at::DATE > obs_date) AS n_late
  FROM d GROUP BY series_id),
panel AS (SELECT DISTINCT obs_date FROM index_daily),
missing AS (
  SELECT s.series_id, count(*) AS n FROM s JOIN panel p ON p.obs_date BETWEEN s.first_date AND s.last_date
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.series_id = s.series_id AND m.obs_date = p.obs_date) GROUP BY ALL)
SELECT s.series_id, first_date, last_date, n_days, n_copies, coalesce(missing.n, 0) AS n_missing_days,
  max_gap_days, n_incomplete, n_stale, n_late
FROM s LEFT JOIN missing USING (series_id)
