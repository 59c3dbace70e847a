"""Star-schema builders, the warehouse, and the batch jobs that compose the operators."""
