"""ETL jobs that load the landing zone, the cleansed layer and the mart."""
