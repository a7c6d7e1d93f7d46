"""DataFrame transformations that build the star schema: six dimensions and the sales fact table."""
