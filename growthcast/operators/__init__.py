"""DataFrame transformations: resampling, enrichment, cleaning, splitting and evaluation."""
