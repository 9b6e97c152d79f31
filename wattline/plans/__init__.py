"""Reports and scheduled jobs built from the operators."""
