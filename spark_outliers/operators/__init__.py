"""DataFrame operators: joins, missing values, profiling, quantiles, outlier rules, time series,
ordering, scaling and density clustering."""
