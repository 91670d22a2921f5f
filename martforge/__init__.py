"""Point-of-sale data marts, keyed loads and exports on Apache Spark."""
