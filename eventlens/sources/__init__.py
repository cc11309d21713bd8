"""Reading and writing: stored tables, raw records, Kafka, JDBC and the generator."""
