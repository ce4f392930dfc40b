"""Row-level Spark expressions for JSON values, payload fields, timestamps, IDs and event classification."""
