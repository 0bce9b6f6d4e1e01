"""Shopping-basket analytics on Apache Spark."""
