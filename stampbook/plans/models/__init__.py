"""MLlib prediction and segmentation models trained on card-level features aggregated in Spark."""
