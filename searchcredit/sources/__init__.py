"""Readers of hit tables and hit files, and writers of report files."""
