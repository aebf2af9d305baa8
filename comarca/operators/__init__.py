"""DataFrame-to-DataFrame operators: census segmentation, normalisation, reports,
datasets, quality checks, statistics and geometry."""
