"""Classification, regression and clustering models."""
