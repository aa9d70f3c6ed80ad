SELECT DISTINCT upload_id, file_name, replace(file_name, '.tcx', '') AS stem FROM trackpoints
