"""Read and update the JSON documents of catalog accounts."""
