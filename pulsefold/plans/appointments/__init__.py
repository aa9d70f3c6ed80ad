"""Build appointments from seven weekly booking feeds that identify people only by surname."""
