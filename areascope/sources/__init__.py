"""Readers and writers: report exports, boundary features, the remote register."""
