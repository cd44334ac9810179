"""DataFrame -> DataFrame operators over hit tables."""
