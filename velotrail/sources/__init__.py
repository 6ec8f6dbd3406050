"""Readers, decoders and sinks for the landed data."""
