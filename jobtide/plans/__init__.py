"""End-to-end batch jobs. Each writes to the warehouse and is safe to rerun if interrupted."""
