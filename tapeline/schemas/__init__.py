"""The Avro trade schema and the Spark schemas of the Bronze, Silver and Gold tables."""
