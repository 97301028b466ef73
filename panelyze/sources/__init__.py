"""Readers of the panel's raw deliveries."""
