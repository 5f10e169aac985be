"""DataFrame-to-DataFrame operators of the feed, ingest and dashboard jobs."""
