"""DataFrame -> DataFrame building blocks of the invoice reports and pipelines."""
