"""Runnable queries over the landing logs, one function per report or check."""
