"""Structured Streaming jobs that keep raw tables current as landings arrive."""
