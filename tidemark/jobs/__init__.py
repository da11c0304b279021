"""Batch jobs. Each takes storage locations and is idempotent, so it can be interrupted at any point and rerun."""
