"""Reading and writing topic logs: Parquet dumps, JSON and Avro messages."""
