"""Training, tuning, scoring and explaining fraud models with Spark ML."""
