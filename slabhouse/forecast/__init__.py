"""24-hour power price forecasting: model, training, scoring and a seasonal baseline."""
