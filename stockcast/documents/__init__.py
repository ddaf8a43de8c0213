"""The JSON requests and responses that callers exchange with the scorer."""
