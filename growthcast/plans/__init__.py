"""End-to-end jobs composed of operators: dataset building, analysis, training and selection."""
