"""reviewlab: review text to validated, model-ready features on Apache Spark."""
