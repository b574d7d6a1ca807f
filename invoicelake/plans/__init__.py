"""End-to-end pipelines: recording invoices and reporting the most-bought product."""
