"""Statistical models. Spark aggregates over subjects and NumPy solves the resulting small linear systems."""
