"""Jobs that update a warehouse. Each writes to new directories, validates the data and publishes atomically."""
