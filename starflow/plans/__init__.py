"""Plans that write: the warehouse catalog layer and the ETL pipelines."""
