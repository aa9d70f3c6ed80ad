-- uses: ride_catalog
SELECT DISTINCT about, firstname, surname FROM ride_catalog
