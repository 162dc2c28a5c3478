"""Reading stored tables, parsing landed API responses, and fetching requests on executors."""
