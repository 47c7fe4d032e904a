"""Read documents from folders and tables, and write results."""
