"""DataFrame -> DataFrame operators: ingest, contract checks, publishing,
metrics, topic statistics and table maintenance."""
