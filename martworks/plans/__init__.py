"""Model materialization: the project definition, full builds and incremental loads."""
