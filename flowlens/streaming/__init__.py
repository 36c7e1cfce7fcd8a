"""Structured Streaming jobs for live traffic. Each job stores its checkpoint in its output folder
and resumes from it on restart, without losing or duplicating rows."""
