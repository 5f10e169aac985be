"""Whole jobs built from the operators: polling to topics, topics to tables, dashboard runs."""
