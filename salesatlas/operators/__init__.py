"""DataFrame transformations: change logs, cleaning, geography, segmentation, markets, demand."""
