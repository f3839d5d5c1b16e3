"""Reading, writing and laying out shop tables."""
