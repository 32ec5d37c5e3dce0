"""End-to-end jobs: cut-off, range, mixed-target, all-task, request-driven, restart and catch-up runs."""
