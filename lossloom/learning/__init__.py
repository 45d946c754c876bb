"""Feature encoding, the three learners, cross-validation and model persistence with Spark MLlib."""
