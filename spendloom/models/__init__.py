"""Models learned from the charges: plan parameters, forecasts, estimates, clusters and outlier scores."""
