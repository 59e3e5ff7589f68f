"""Entry points for spark-submit, one module per job."""
