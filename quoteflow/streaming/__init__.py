"""Restartable Structured Streaming queries over file-landed logs."""
