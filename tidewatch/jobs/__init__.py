"""End-to-end jobs that read from a source and write to a sink. Each is exposed as a CLI command."""
