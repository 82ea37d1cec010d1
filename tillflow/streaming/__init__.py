"""Structured Streaming jobs. Each job resumes from its output folder on restart."""
