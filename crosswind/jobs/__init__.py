"""Batch jobs that read topics and tables and write to a warehouse. A failed write always fails the job."""
