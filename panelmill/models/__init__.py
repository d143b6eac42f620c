"""Statistical models of the panel. Spark aggregates the rows; only coefficients and centroids reach the driver."""
