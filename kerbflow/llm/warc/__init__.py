"""Read and write web archives: WARC records in ZIP packages that follow the WACZ layout."""
