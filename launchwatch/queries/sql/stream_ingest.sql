SELECT * EXCLUDE (product_url, url_attempted) FROM ${ingest_job}
