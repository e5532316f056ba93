"""Reports and tables derived from the quote feed."""
