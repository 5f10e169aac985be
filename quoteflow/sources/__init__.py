"""Readers and writers for landed poll responses, the quote message log and the stored tables."""
