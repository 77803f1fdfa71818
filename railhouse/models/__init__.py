"""Models trained on the standard zone with Spark ML."""
