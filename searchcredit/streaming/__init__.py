"""Structured Streaming jobs over hit files arriving in a folder."""
