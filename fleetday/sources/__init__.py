"""Readers and writers: tables by path, and the reservation topic, live or landed."""
