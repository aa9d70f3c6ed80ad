"""Bookings and appointments."""
