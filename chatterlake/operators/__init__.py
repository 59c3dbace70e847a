"""DataFrame -> DataFrame operators: comment trees, selection, models, graphs and sketches."""
