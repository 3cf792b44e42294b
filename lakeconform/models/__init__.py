"""Statistical and machine learning models built on the conformed tables."""
