"""Scalar building blocks: payload decoding, numbers, timestamps and zones."""
