"""Model preparation, Spark ML fare and trip-class models, metrics, and the neural regressor."""
