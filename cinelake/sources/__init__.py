"""Readers for the film lake: landing logs, text folders and their typed layouts."""
