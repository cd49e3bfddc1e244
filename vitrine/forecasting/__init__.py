"""Monthly forecasts for any number of time series, using a piecewise-linear trend plus yearly seasonality."""
