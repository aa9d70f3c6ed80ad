"""Bike time trials. A ride is the set of points with the same `upload_id` and `file_name`."""
