"""Structured Streaming over the change logs, versioned result tables and the daily merge."""
