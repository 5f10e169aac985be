"""Stock-quote feed, ingest and analytics jobs on Spark DataFrames and Structured Streaming."""
