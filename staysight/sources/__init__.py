"""Readers and writers of the booking data."""
