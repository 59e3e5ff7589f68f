"""Models trained on archive and event data with Spark ML."""
