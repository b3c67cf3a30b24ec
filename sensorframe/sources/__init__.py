"""Readers for the landed inputs: device messages, logger XML and CSV exports, forecast bodies, stored tables."""
