"""Job-market analytics on Apache Spark, from captured pages to reports."""
