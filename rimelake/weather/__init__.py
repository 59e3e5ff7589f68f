"""Analysis and maintenance of the archive of daily station observations."""
