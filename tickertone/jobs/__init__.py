"""Batch jobs that maintain the warehouse tables. Each is safe to retry after a failure at any point."""
