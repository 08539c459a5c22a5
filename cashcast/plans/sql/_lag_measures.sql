avg(v) AS mean,
  quantile_cont(v, 0.5) AS median,
  stddev_samp(v) AS stddev,
  var_samp(v) AS variance,
  count(v) AS count,
  min(v) AS min,
  max(v) AS max,
  quantile_cont(v, 0.3) AS p30,
  quantile_cont(v, 0.6) AS p60,
  quantile_cont(v, 0.7) AS p70,
  quantile_cont(v, 0.8) AS p80,
  quantile_cont(v, 0.9) AS p90,
  quantile_cont(v, 1.0) AS p100,
  quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
  max(v) - min(v) AS range
