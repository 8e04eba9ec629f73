"""Decode raw messages into events and enrich events into labelled views.

These DataFrame transformations are shared by batch and streaming jobs.
"""
