"""Whole jobs over a film lake: build, export, refresh, serve requests, merge deliveries."""
