"""Statistical models, trained and applied on Spark."""
