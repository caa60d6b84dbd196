"""Read inputs and write results."""
